"""rollcall: membership, event attendance and survey analytics on Spark DataFrames.

Operators take DataFrames (usually a ``Tables`` bundle) and return lazy DataFrames built from
built-in Spark expressions, so that they scale across a cluster. Jobs in ``rollcall.plans``
take a SparkSession and a snapshot folder.
"""

from rollcall.schema import SCHEMAS, Tables
from rollcall.sources.tables import load_tables

__all__ = ["SCHEMAS", "Tables", "load_tables"]

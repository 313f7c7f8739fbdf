"""Streaming reads of raw batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.schema import BATCH_SCHEMAS


def stream_source(location: str, name: str) -> str:
    """The path a stream of ``name`` reads: a landing folder ``name.parquet`` or one file.

    The one-character class makes the path a pattern, which the file source accepts for a
    single file as well as for a folder of arriving files.
    """
    return f"{location.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, location: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the batch ``name`` with its declared schema."""
    reader = spark.readStream.schema(BATCH_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_source(location, name))

"""Typed reading and writing of snapshots: one folder holding one Parquet table per name."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.joins import expected_bytes
from rollcall.schema import BATCH_SCHEMAS, LOOKED_UP_BY, SCHEMAS, SORTED_BY, WRITE_ORDER, Tables
from rollcall.sources.updates import History, history, with_updates

#: Expected bytes of a sorted table that one task sorts and writes, and a size that Spark can't have got from files.
SORTED_BYTES = 8 << 20
UNKNOWN_BYTES = 1 << 46


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    return f"{location.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Reads one table with its declared schema and all updates; one whose files are absent reads empty."""
    return with_updates(spark, history(spark, location), name, SCHEMAS.get(name) or BATCH_SCHEMAS[name], fmt)


def load_tables(spark: SparkSession, location: str, fmt: str = "parquet") -> Tables:
    """The eight tables of a snapshot, each typed by its declared schema, none inferred.

    A table is opened when it is first used. All show the snapshot as it is now, whatever is
    added to it later.
    """
    return tables_at(spark, history(spark, location), fmt)


def tables_at(spark: SparkSession, past: History, fmt: str = "parquet") -> Tables:
    """The tables as they were when ``past`` was read."""
    return Tables(**{name: partial(with_updates, spark, past, name, schema, fmt) for name, schema in SCHEMAS.items()})


def read_batch(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A raw batch (form posts, answers, member edits, check-ins) with its declared schema."""
    return with_updates(spark, History(location.rstrip("/")), name, BATCH_SCHEMAS[name], fmt)


def table_row_counts(t: Tables) -> DataFrame:
    """One row per table with all of its rows counted, NULLs and repeated keys included."""
    parts = [
        t.get(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in SCHEMAS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def save_snapshot(t: Tables, location: str, read_from: str | None = None, fmt: str = "parquet") -> list[tuple[str, int, int]]:
    """Writes every table whole into the new folder ``location``, parents before children.

    The folder must not exist yet, so a snapshot is never written over the one being read. Rows are
    sorted so that those of one event or form lie together, and files can be skipped when one
    event's, form's or member's rows are read.
    Returns (table_name, write_order, written_rows), counted from the files just written.
    """
    if read_from is not None and read_from.rstrip("/") == location.rstrip("/"):
        raise ValueError("a snapshot is never written over the folder it was read from")
    spark = t.members.sparkSession
    report = []
    for order, name in enumerate(WRITE_ORDER, start=1):
        path = table_path(location, name, fmt)
        rows, keys = t.get(name), SORTED_BY.get(name)
        if keys:
            size = expected_bytes(rows)
            tasks = [size // SORTED_BYTES + 1] if size < UNKNOWN_BYTES else []
            rows = rows.repartitionByRange(*tasks, *keys).sortWithinPartitions(*keys)
        filters = {f"parquet.bloom.filter.enabled#{column}": "true" for column in LOOKED_UP_BY.get(name, [])}
        options = {"parquet.bloom.filter.adaptive.enabled": "true", **filters} if filters and fmt == "parquet" else {}
        rows.write.mode("errorifexists").format(fmt).options(**options).save(path)
        written = spark.read.format(fmt).schema(SCHEMAS[name]).load(path).count()
        report.append((name, order, written))
    return report


def write_tables(tables: dict[str, DataFrame], location: str, fmt: str = "parquet") -> None:
    """Writes the given tables (changed tables, rejects) into the new folder ``location``."""
    for name, df in tables.items():
        df.write.mode("errorifexists").format(fmt).save(table_path(location, name, fmt))

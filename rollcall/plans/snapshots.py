"""Snapshot jobs: typed loading, writing a new snapshot, validation and integrity audits."""

from __future__ import annotations

from functools import reduce
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import integrity, privacy, sync
from rollcall.plans import changes, surveys
from rollcall.schema import WRITE_ORDER, Tables
from rollcall.session import fresh_folder
from rollcall.sources.tables import load_tables as read_snapshot
from rollcall.sources.tables import save_snapshot as write_snapshot
from rollcall.sources.tables import table_path, table_row_counts, tables_at, write_tables
from rollcall.sources.updates import continued, history, update_rows


def load_tables(spark: SparkSession, location: str) -> DataFrame:
    """Rows per table of the snapshot, read by declared schema; absent tables count 0."""
    return table_row_counts(read_snapshot(spark, location))


def written_counts(spark: SparkSession, output: str) -> DataFrame:
    """(table_name, write_order, written_rows) read back from a written snapshot."""
    back = read_snapshot(spark, output)
    parts = [
        back.get(name).agg(F.count(F.lit(1)).cast("long").alias("written_rows")).select(
            F.lit(name).alias("table_name"), F.lit(order).cast("int").alias("write_order"), "written_rows"
        )
        for order, name in enumerate(WRITE_ORDER, start=1)
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def save_snapshot(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Copies the snapshot at ``location`` into the new folder ``output``, parents first."""
    output = output or fresh_folder(spark, "snapshot")
    write_snapshot(read_snapshot(spark, location), output, read_from=location)
    return written_counts(spark, output)


def id_high_water(spark: SparkSession, location: str) -> DataFrame:
    """Per table, the largest id in use (1 when empty) and the next id, one above it."""
    return sync.id_high_water(read_snapshot(spark, location))


def load_validated_snapshot(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Quarantines every row breaking a required-column, unique-key or reference rule.

    Writes the clean snapshot (all quarantined rows removed) to ``output`` and the violations
    beside it as ``quarantine.parquet``; returns the violations as written.
    """
    output = output or fresh_folder(spark, "validated")
    t = read_snapshot(spark, location)
    quarantine_path = table_path(output, "quarantine")
    integrity.quarantine(t).write.mode("errorifexists").parquet(quarantine_path)
    violations = spark.read.parquet(quarantine_path)
    write_snapshot(integrity.without_quarantined(t, violations), output, read_from=location)
    return violations


def clean_tables(spark: SparkSession, output: str) -> Tables:
    """The clean snapshot written by ``load_validated_snapshot``."""
    return read_snapshot(spark, output)


def nightly_integrity_audit(spark: SparkSession, location: str) -> DataFrame:
    """Per table and rule, the rows breaking required-column, unique-key and reference rules."""
    return integrity.integrity_audit(read_snapshot(spark, location))


def mismatched_session_events(spark: SparkSession, location: str) -> DataFrame:
    """Attendance rows whose existing session belongs to another event than the row's."""
    return integrity.mismatched_session_events(read_snapshot(spark, location))


def repeated_full_event_rows(spark: SparkSession, location: str) -> DataFrame:
    """(member, event) pairs recorded two or more times as whole-event attendance."""
    return integrity.repeated_full_event_rows(read_snapshot(spark, location))



#: The reports of refused rows that the nightly update writes, and the table whose batch they are of.
_REFUSED = {"members": "rejected_changes", "attendance": "rejected_marks", "surveys": "rejected_submissions"}


def nightly_update(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Applies the day's member changes, check-ins and survey submissions, in this order, and writes the result.

    Each batch meets the tables as the one before left them. They are worked into a snapshot that
    nobody reads yet; then all eight tables and the refused rows are written whole to the new folder
    ``output``. Returns each table's rows before and after and the refused rows of its batch.
    """
    output = output or fresh_folder(spark, "nightly-update")
    night = continued(spark, location, "nightly-batches")
    changes.apply_member_changes(spark, location, night)
    changes.record_attendance_marks(spark, location, night)
    surveys.ingest_survey_submissions(spark, location, night)
    past = history(spark, night)
    write_snapshot(tables_at(spark, past), output, read_from=location)
    refused = {table: update_rows(spark, past, report) for table, report in _REFUSED.items()}
    write_tables({_REFUSED[table]: rows for table, rows in refused.items() if rows is not None}, output)

    def rows_of(t: Tables, name: str) -> DataFrame:
        return table_row_counts(t).withColumnRenamed("row_count", name)

    counts = [F.struct(F.lit(table).alias("table_name"), F.lit(0 if rows is None else rows.count()).cast("long").alias("refused_rows"))
              for table, rows in refused.items()]
    told = spark.range(1).select(F.inline(F.array(*counts)))
    both = rows_of(read_snapshot(spark, location), "rows_before").join(rows_of(read_snapshot(spark, output), "rows_after"), "table_name")
    return both.join(told, "table_name", "left").select(
        "table_name", "rows_before", "rows_after", F.coalesce("refused_rows", F.lit(0)).cast("long").alias("refused_rows"))


def anonymous_snapshot(spark: SparkSession, location: str, secret: str | None = None, output: str | None = None) -> DataFrame:
    """Writes a copy of the snapshot for analysis, with tokens in place of personal details; returns its members.

    The same ``secret`` gives the same tokens in every copy. Without one, a fresh secret is drawn and
    forgotten, so that the copy can't be linked to any other.
    """
    output = output or fresh_folder(spark, "anonymous")
    write_snapshot(privacy.anonymous(read_snapshot(spark, location), secret or token_hex(32)), output, read_from=location)
    return read_snapshot(spark, output).members

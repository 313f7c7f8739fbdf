"""Report sets written together from one snapshot, so that every view agrees.

The snapshot folder is read once into a ``Tables`` bundle and never changes, and every part
is written into one new folder. Readers take the folder whole.

Reports that need the same joined or counted rows share them: Spark puts a persisted result
in place of every equal part of a later plan.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.joins import expected_bytes
from rollcall.functions.numbering import GROUP_ROWS
from rollcall.operators import integrity, lookups, reports, surveys
from rollcall.schema import Tables
from rollcall.session import fresh_folder, shuffle_partitions
from rollcall.sources.tables import UNKNOWN_BYTES, load_tables, table_path, write_tables

#: Expected bytes of attendance that one task keeps together by member.
MEMBER_BYTES = 4 << 20


def dashboard_parts(t: Tables) -> dict[str, DataFrame]:
    return {
        "dashboard_counts": reports.dashboard_counts(t),
        "top_members": reports.top_members(t, 12),
        "event_overview": reports.event_overview(t),
    }


def dashboard_snapshot(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Writes the table sizes, the twelve most active members and the per-event overview
    from one snapshot into ``output``; returns the size row as written."""
    output = output or fresh_folder(spark, "dashboard")
    write_tables(dashboard_parts(load_tables(spark, location)), output)
    return spark.read.parquet(table_path(output, "dashboard_counts"))


def all_reports(t: Tables) -> dict[str, DataFrame]:
    """Every report and list over one snapshot, with blank searches."""
    return {
        **dashboard_parts(t),
        "active_members": reports.active_members(t),
        "event_attendees": reports.event_attendees(t),
        "session_unique_attendees": reports.session_unique_attendees(t),
        "session_attendees": reports.session_attendees(t),
        "member_directory": reports.member_directory(t),
        "member_history": reports.member_history(t),
        "event_directory": reports.event_directory(t),
        "session_catalog": reports.session_catalog(t),
        "session_header": reports.session_header(t),
        "attendance_log": reports.attendance_log(t),
        "session_attendance_counts": reports.session_attendance_counts(t),
        "event_roster": reports.event_roster(t),
        "survey_form_counts": reports.survey_form_counts(t),
        "member_profile": lookups.member_profile(t),
        "attendance_selections": lookups.attendance_selections(t),
        "form_questions": lookups.form_questions(t),
        "survey_sources": lookups.survey_sources(t),
        "event_options": lookups.event_options(t),
        "session_options": lookups.session_options(t),
        "admin_directory": lookups.admin_directory(t),
        "survey_response_search": lookups.survey_response_search(t),
        "orphaned_survey_responses": surveys.orphaned_survey_responses(t),
        "question_key_collisions": surveys.question_key_collisions(t.survey_questions),
        "integrity_audit": integrity.integrity_audit(t),
    }


@contextmanager
def shared_results(t: Tables) -> Iterator[Tables]:
    """The tables with attendance read from its files once, and with what several reports need kept on the executors' disks.

    Attendance lies together by member, so that counts and joins by member don't move its rows again,
    unless a member has too many rows for one task. Nothing is held in memory, and parts lost with an
    executor are worked out again.
    """
    size = expected_bytes(t.attendance)
    tasks = max(shuffle_partitions(t.attendance.sparkSession), size // MEMBER_BYTES + 1 if size < UNKNOWN_BYTES else 1)
    shared = [t.attendance.repartition(tasks, "member_id").sortWithinPartitions("member_id").persist(StorageLevel.DISK_ONLY)]
    try:
        if not reports.rows_per(shared[0], "member_id").filter(F.col("count") > GROUP_ROWS).isEmpty():
            shared.append(shared[0].repartition(tasks, "id").persist(StorageLevel.DISK_ONLY))
        t = t.with_tables(attendance=shared[-1])
        shared.append(reports.member_event_rows(t.attendance).persist(StorageLevel.DISK_ONLY))
        yield t
    finally:
        for df in reversed(shared):
            df.unpersist()


def write_reports(t: Tables, output: str) -> list[str]:
    """Writes every report into the new folder ``output`` and returns their names."""
    with shared_results(t) as shared:
        parts = all_reports(shared)
        write_tables(parts, output)
    return list(parts)


def reports_refresh(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Recomputes every report over the snapshot at ``location`` and writes them all into the
    new folder ``output``. Returns (report_name, row_count) read back from what was written."""
    output = output or fresh_folder(spark, "reports")
    names = write_reports(load_tables(spark, location), output)
    counts = [
        spark.read.parquet(table_path(output, name)).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        .select(F.lit(name).alias("report_name"), "row_count")
        for name in names
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)

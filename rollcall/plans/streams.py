"""Streaming jobs run to the end of the data that has arrived, then read back.

Each job takes everything available under ``location`` (``trigger(availableNow)``) into the snapshot
``output``, keeping its progress there, and returns the job's current result. ``output`` may be
``location`` itself; by default it is a new snapshot that continues it. Calling the job again with the
same ``output`` resumes from the saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.session import fresh_folder
from rollcall.streaming import jobs


def _run(spark: SparkSession, output: str | None, label: str) -> jobs.StreamRun:
    return jobs.StreamRun(output or fresh_folder(spark, label))


def attendance_marks_stream(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Records arriving check-ins continuously; returns the attendance rows added so far."""
    run = _run(spark, output, "attendance-stream")
    jobs.start_attendance_marks(spark, location, run).awaitTermination()
    return jobs.added_marks(spark, run).select("seq", "member_id", "event_id", "session_id", "status")


def live_event_attendance_counts(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Keeps per-event check-ins, distinct attendees and whole-event check-ins current."""
    run = _run(spark, output, "live-counts")
    jobs.start_live_counts(spark, location, run).awaitTermination()
    return jobs.live_event_counts(spark, run)


def survey_submissions_stream(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Stores arriving survey submissions as responses; returns the responses stored so far."""
    run = _run(spark, output, "submission-stream")
    jobs.start_survey_submissions(spark, location, run).awaitTermination()
    return jobs.stored_responses(spark, run).drop("id")


def member_changes_stream(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Applies arriving member changes in seq order; returns the current members."""
    run = _run(spark, output, "member-stream")
    jobs.start_member_changes(spark, location, run).awaitTermination()
    return jobs.current_members(spark, run).select("id", "insert_seq", "full_name_en", "email", "created_at")

"""Report jobs over one snapshot folder: rankings, directories and per-event listings.

Each job reads the tables it needs with their declared schemas and returns the report as a
lazy DataFrame. Search parameters default to blank, which lists everything. An id of an event,
session or member gives only its part of the report, and only its rows are read and numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import reports
from rollcall.sources.tables import load_tables, read_batch


def dashboard_counts(spark: SparkSession, location: str) -> DataFrame:
    """One row holding the sizes of members, events, sessions, attendance and responses."""
    return reports.dashboard_counts(load_tables(spark, location))


def top_members(spark: SparkSession, location: str, k: int = 12) -> DataFrame:
    """The ``k`` members with the most attendance rows, then by name and id."""
    return reports.top_members(load_tables(spark, location), k)


def event_overview(spark: SparkSession, location: str) -> DataFrame:
    """Every event with exact distinct attendees and record counts, by name."""
    return reports.event_overview(load_tables(spark, location))


def active_members(spark: SparkSession, location: str, q: str = "") -> DataFrame:
    """Searched members ranked by attendance rows, distinct events, name and id."""
    return reports.active_members(load_tables(spark, location), q)


def event_attendees(spark: SparkSession, location: str, q: str = "", event_id: int | None = None) -> DataFrame:
    """Per existing event, each kept member with rows under that event id."""
    return reports.event_attendees(load_tables(spark, location), q, event_id)


def session_unique_attendees(spark: SparkSession, location: str, event_id: int | None = None) -> DataFrame:
    """Every session with the distinct members of rows naming it, whatever their event."""
    return reports.session_unique_attendees(load_tables(spark, location), event_id)


def session_attendees(spark: SparkSession, location: str, q: str = "", session_id: int | None = None) -> DataFrame:
    """Per session, each attendance row's member, repeats kept, by name."""
    return reports.session_attendees(load_tables(spark, location), q, session_id)


def member_directory(spark: SparkSession, location: str, q: str = "") -> DataFrame:
    """Searched members with attendance and distinct event counts, by name."""
    return reports.member_directory(load_tables(spark, location), q)


def member_history(spark: SparkSession, location: str, member_id: int | None = None) -> DataFrame:
    """Per existing member, their rows under existing events with session details."""
    return reports.member_history(load_tables(spark, location), member_id)


def event_directory(spark: SparkSession, location: str) -> DataFrame:
    """All event columns with distinct attendees and attendance records, by name."""
    return reports.event_directory(load_tables(spark, location))


def session_catalog(spark: SparkSession, location: str, order: str = "event") -> DataFrame:
    """Sessions of existing events with the event's name, by event then date, or by date."""
    return reports.session_catalog(load_tables(spark, location), order)


def session_header(spark: SparkSession, location: str, q: str = "", session_id: int | None = None) -> DataFrame:
    """Each session of an existing event with that event and its searched attendee rows."""
    return reports.session_header(load_tables(spark, location), q, session_id)


def attendance_log(spark: SparkSession, location: str, q: str = "") -> DataFrame:
    """Every row with existing member and event, searchable by member, event or session name."""
    return reports.attendance_log(load_tables(spark, location), q)


def session_attendance_counts(spark: SparkSession, location: str, event_id: int | None = None) -> DataFrame:
    """Every session with all attendance rows naming it, repeats and other events included."""
    return reports.session_attendance_counts(load_tables(spark, location), event_id)


def event_roster(spark: SparkSession, location: str, q: str = "", event_id: int | None = None) -> DataFrame:
    """Per existing event, its rows with member and session details, by session date."""
    return reports.event_roster(load_tables(spark, location), q, event_id)


def survey_form_counts(spark: SparkSession, location: str) -> DataFrame:
    """Forms newest first with the responses whose survey name equals the title exactly."""
    return reports.survey_form_counts(load_tables(spark, location))


def audience_profile(spark: SparkSession, location: str) -> DataFrame:
    """Each event's attending members by gender, city, current status and English level."""
    return reports.audience_profile(load_tables(spark, location))


def monthly_activity(spark: SparkSession, location: str) -> DataFrame:
    """Registrations, check-ins, returning members and survey submissions month by month."""
    marks, submissions = (read_batch(spark, location, name) for name in ("attendance_marks", "form_submissions"))
    return reports.monthly_activity(load_tables(spark, location), marks, submissions)

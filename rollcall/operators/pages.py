"""One event's, session's or member's page: its parts of the reports, put together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators import lookups, reports
from rollcall.schema import MEMBER_FIELDS, Tables

_EVENT = (
    "section string, id bigint, position bigint, name string, session_date string, total bigint, "
    "session_names string, work_or_field string")
_SESSION = (
    "section string, id bigint, position bigint, name string, session_date string, event_name string, "
    "attendee_rows bigint, member_id bigint, phone string, work_or_field string")


def _sections(schema: str, **parts: DataFrame) -> DataFrame:
    """The parts below each other with their names; a column that a part lacks is NULL there."""
    columns = [column.split() for column in schema.split(", ")]
    out = None
    for name, part in parts.items():
        part = part.withColumn("section", F.lit(name))
        part = part.select([(F.col(c) if c in part.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns])
        out = part if out is None else out.unionByName(part)
    return out


def event_page(t: Tables, event_id: int, q: str | None = None) -> DataFrame:
    """An event's sessions with their attendees counted, and its attending members that match ``q``.

    An event that doesn't exist gives no rows, whatever names it.
    """
    known = t.org_events.filter(F.col("id") == event_id).select(F.col("id").alias("event_id"))
    sessions = reports.session_unique_attendees(t, event_id).join(F.broadcast(known), "event_id", "left_semi")
    attendees = reports.event_attendees(t, q, event_id)
    return _sections(
        _EVENT,
        session=sessions.withColumnRenamed("attendee_count", "total"),
        attendee=attendees.withColumnsRenamed({"member_id": "id", "full_name_en": "name", "attendance_count": "total"}))


def session_page(t: Tables, session_id: int, q: str | None = None) -> DataFrame:
    """A session with its event, and every attendance row that names it, by the member's name.

    ``q`` searches the members. A session that doesn't exist, or whose event doesn't, gives no rows.
    """
    header = reports.session_header(t, q, session_id)
    attendees = reports.session_attendees(t, q, session_id).join(F.broadcast(header.select("session_id")), "session_id", "left_semi")
    return _sections(
        _SESSION,
        session=header.withColumnsRenamed({"session_id": "id", "session_name": "name"}),
        attendee=attendees.withColumnsRenamed({"attendance_id": "id", "full_name_en": "name"}))


def member_page(t: Tables, member_id: int) -> DataFrame:
    """A member's profile, a row for each field, and their attendance in the order of their history."""
    profile = lookups.member_profile(reports.of_member(t, member_id))
    fields = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("label"), F.col(c).alias("value"))
                       for i, c in enumerate(MEMBER_FIELDS, 1)])
    history = reports.member_history(t, member_id)
    return _sections(
        "section string, position bigint, label string, value string, effective_date string, status string",
        profile=profile.select(F.inline(fields)),
        attendance=history.withColumnsRenamed({"event_name": "label", "session_label": "value"}))

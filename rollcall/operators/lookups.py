"""Searches, pick lists and keyed lookups over single tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.numbering import with_position
from rollcall.functions.text import (
    DIRECTORY_COLUMNS,
    SURVEY_COLUMNS,
    dash_if_missing,
    keyword_filter,
)
from rollcall.schema import MEMBER_FIELDS, Tables


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def keyword_search_members(t: Tables, q: str | None = None) -> DataFrame:
    """Members any of whose directory fields match ``LIKE '%q%'`` with only A-Z folded.

    ``%`` and ``_`` in ``q`` are wildcards, nothing escapes them, NULL never matches and a
    blank ``q`` keeps every member.
    """
    return keyword_filter(t.members, q, DIRECTORY_COLUMNS)


def member_picker(t: Tables, q: str = "") -> DataFrame:
    """Members whose names and phone, joined by spaces and lower-cased, contain ``q`` literally.

    Unlike the keyword search, ``q`` is not stripped, wildcards are plain characters, case is
    folded for every script and a match may span two fields.
    """
    text = F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in ("full_name_en", "full_name_ar", "phone")]))
    rows = t.members.select("id", "full_name_en", "full_name_ar", "phone")
    if q:
        rows = rows.filter(F.instr(text, F.lower(F.lit(q))) > 0)
    return with_position(rows, [_asc("full_name_en"), _asc("id")])


def lookup_rows(df: DataFrame, keys: DataFrame, on: str = "id") -> DataFrame:
    """Rows of ``df`` whose ``on`` value is among ``keys``'s single column; repeats give one row.

    A semi join keeps each stored row once however often it is requested and never adds
    rows for unknown keys.
    """
    key = keys.columns[0]
    wanted = keys.select(F.col(key).alias(on)).filter(F.col(on).isNotNull())
    return df.join(wanted, on, "left_semi")


def member_profile(t: Tables) -> DataFrame:
    """Every member with '-' in place of each NULL or '' profile field."""
    return t.members.select(
        "id", "full_name_en", *[dash_if_missing(c).alias(c) for c in MEMBER_FIELDS[1:]]
    )


def attendance_selections(t: Tables) -> DataFrame:
    """Per member, the event ids of their full-event rows and the ids of their session rows.

    Ids are decimal text, repeats kept, sorted as text. Rows are first counted per distinct
    value, so a very active member's state is its distinct picks, not all its rows.
    """
    full = F.col("session_id").isNull()
    values = t.attendance.select(
        "member_id",
        full.alias("full_event"),
        F.when(full, F.col("event_id")).otherwise(F.col("session_id")).cast("string").alias("value"),
    )
    counted = values.groupBy("member_id", "full_event", "value").agg(F.count(F.lit(1)).alias("n"))
    pair = F.struct("value", F.array_repeat("value", F.col("n").cast("int")).alias("repeated"))
    per_member = counted.groupBy("member_id").agg(
        F.collect_list(F.when(F.col("full_event"), pair)).alias("__events"),
        F.collect_list(F.when(~F.col("full_event"), pair)).alias("__sessions"),
    )
    members = t.members.select(F.col("id").alias("member_id"))
    empty = F.array().cast("array<string>")
    return members.join(per_member, "member_id", "left").select(
        "member_id",
        F.coalesce(F.flatten(F.sort_array("__events")["repeated"]), empty).alias("event_ids"),
        F.coalesce(F.flatten(F.sort_array("__sessions")["repeated"]), empty).alias("session_ids"),
    )


def form_questions(t: Tables, form_id: int | None = None) -> DataFrame:
    """Each form's questions (or one form's) in display order: sort_order (NULL first), then id."""
    questions = t.survey_questions if form_id is None else t.survey_questions.filter(F.col("survey_form_id") == form_id)
    return with_position(
        questions.select("survey_form_id", "id", "question_text", "field_key", "field_type", "sort_order"),
        [_asc("sort_order"), _asc("id")],
        partition_by=["survey_form_id"],
    )


def survey_sources(t: Tables) -> DataFrame:
    """Forms whose source link is neither NULL nor ''. Links are never fetched."""
    return t.survey_forms.filter(F.col("source_link") != "").select("id", "title", "source_link")


def event_options(t: Tables) -> DataFrame:
    """Events by name for pick lists."""
    return with_position(t.org_events.select("id", "name", "event_date"), [_asc("name"), _asc("id")])


def session_options(t: Tables, event_id: int | None = None) -> DataFrame:
    """Each event's sessions (or one event's) by date text, then name, for pick lists."""
    sessions = t.event_sessions if event_id is None else t.event_sessions.filter(F.col("event_id") == event_id)
    return with_position(
        sessions.select("event_id", "id", "name", "session_date"),
        [_asc("session_date"), _asc("name"), _asc("id")],
        partition_by=["event_id"],
    )


def admin_directory(t: Tables) -> DataFrame:
    """Accounts by username; the password hash is never selected."""
    return with_position(
        t.admins.select("id", "username", "full_name", "role", "created_at"),
        [_asc("username"), _asc("id")],
    )


SURVEY_LISTING = [
    "id", "survey_name", "response_time", "full_name", "phone", "city", "university_school",
    "field_work", "interest_reason", "learn_most", "heard_from", "raw_answers",
]


def survey_response_search(t: Tables, q: str | None = None) -> DataFrame:
    """Searched responses newest first by response time as text, then name and id."""
    rows = keyword_filter(t.surveys, q, SURVEY_COLUMNS).select(*SURVEY_LISTING)
    return with_position(
        rows, [F.col("response_time").desc_nulls_last(), _asc("full_name"), _asc("id")]
    )

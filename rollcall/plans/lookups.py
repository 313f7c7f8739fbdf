"""Lookup jobs over one snapshot folder: searches, pick lists and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import lookups
from rollcall.sources.tables import load_tables


def keyword_search_members(spark: SparkSession, location: str, q: str = "") -> DataFrame:
    """Members any of whose directory fields match ``LIKE '%q%'`` with only A-Z folded."""
    return lookups.keyword_search_members(load_tables(spark, location), q)


def member_picker(spark: SparkSession, location: str, q: str = "") -> DataFrame:
    """Members whose names and phone, joined by spaces and lower-cased, contain ``q`` literally."""
    return lookups.member_picker(load_tables(spark, location), q)


def member_profile(spark: SparkSession, location: str) -> DataFrame:
    """Every member with '-' in place of each NULL or '' profile field."""
    return lookups.member_profile(load_tables(spark, location))


def attendance_selections(spark: SparkSession, location: str) -> DataFrame:
    """Per member, the event ids of their full-event rows and the ids of their session rows."""
    return lookups.attendance_selections(load_tables(spark, location))


def form_questions(spark: SparkSession, location: str, form_id: int | None = None) -> DataFrame:
    """Each form's questions (or one form's) in display order: sort_order (NULL first), then id."""
    return lookups.form_questions(load_tables(spark, location), form_id)


def survey_sources(spark: SparkSession, location: str) -> DataFrame:
    """Forms whose source link is neither NULL nor ''. Links are never fetched."""
    return lookups.survey_sources(load_tables(spark, location))


def event_options(spark: SparkSession, location: str) -> DataFrame:
    """Events by name for pick lists."""
    return lookups.event_options(load_tables(spark, location))


def session_options(spark: SparkSession, location: str, event_id: int | None = None) -> DataFrame:
    """Each event's sessions (or one event's) by date text, then name, for pick lists."""
    return lookups.session_options(load_tables(spark, location), event_id)


def admin_directory(spark: SparkSession, location: str) -> DataFrame:
    """Accounts by username; the password hash is never selected."""
    return lookups.admin_directory(load_tables(spark, location))


def survey_response_search(spark: SparkSession, location: str, q: str = "") -> DataFrame:
    """Searched responses newest first by response time as text, then name and id."""
    return lookups.survey_response_search(load_tables(spark, location), q)

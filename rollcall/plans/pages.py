"""Jobs for the page of one event, session or member, read from its own rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import pages
from rollcall.sources.tables import load_tables


def event_page(spark: SparkSession, location: str, event_id: int = 1, q: str = "") -> DataFrame:
    """One event's sessions with their attendees counted, and its attending members."""
    return pages.event_page(load_tables(spark, location), event_id, q)


def session_page(spark: SparkSession, location: str, session_id: int = 1, q: str = "") -> DataFrame:
    """One session with its event, and everyone recorded as attending it."""
    return pages.session_page(load_tables(spark, location), session_id, q)


def member_page(spark: SparkSession, location: str, member_id: int = 1) -> DataFrame:
    """One member's profile and whole attendance history."""
    return pages.member_page(load_tables(spark, location), member_id)

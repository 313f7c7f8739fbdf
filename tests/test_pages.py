"""One event's, session's or member's page equals its part of the full reports."""

from __future__ import annotations

import os

import pytest

from rollcall.operators import lookups, pages, reports
from rollcall.plans.snapshots import save_snapshot
from rollcall.schema import MEMBER_FIELDS
from rollcall.sources.tables import load_tables
from tests.test_plans import plan_of


def rows(df, where: str | None = None, columns: list[str] | None = None) -> list[tuple]:
    df = df.where(where) if where else df
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


@pytest.fixture(scope="module")
def t(spark, odd):
    return load_tables(spark, odd)


@pytest.mark.parametrize("name, key, value, q", [
    ("event_attendees", "event_id", 1, None), ("event_attendees", "event_id", 2, "port"),
    ("session_unique_attendees", "event_id", 1, None), ("session_attendance_counts", "event_id", 2, None),
    ("session_attendees", "session_id", 1, "a"), ("session_header", "session_id", 2, None),
    ("member_history", "member_id", 1, None), ("event_roster", "event_id", 1, None),
    ("event_roster", "event_id", -1, None), ("session_unique_attendees", "event_id", -1, None),
])
def test_one_part_equals_that_of_the_full_report(t, name, key, value, q):
    report = getattr(reports, name)
    search = {"q": q} if q else {}
    part = rows(report(t, **search, **{key: value}))
    assert part == rows(report(t, **search), f"{key} = {value}")
    assert part or value < 0 or q


def test_questions_and_sessions_of_one_form_and_event(t):
    assert rows(lookups.form_questions(t, 1)) == rows(lookups.form_questions(t), "survey_form_id = 1") != []
    assert rows(lookups.session_options(t, 1)) == rows(lookups.session_options(t), "event_id = 1") != []


def test_the_condition_reaches_sorted_files(spark, sf01, scratch):
    output = os.path.join(scratch, "sorted")
    save_snapshot(spark, sf01, output)
    t = load_tables(spark, output)
    assert "PushedFilters: [IsNotNull(event_id), EqualTo(event_id,3)]" in plan_of(reports.of_event(t, 3).attendance)
    assert "EqualTo(member_id,3)" in plan_of(reports.of_member(t, 3).attendance)
    assert "In(session_id, [" in plan_of(reports.of_event_sessions(t, 1).attendance)
    events = [r.event_id for r in spark.read.parquet(f"{output}/attendance.parquet").coalesce(1).collect()]
    assert sum(a != b for a, b in zip(events, events[1:])) <= len(set(events)) + 8


def test_pages_hold_their_parts_of_the_reports(t):
    page = pages.event_page(t, 1, "a")
    assert rows(page, "section = 'session'", ["id", "position", "name", "session_date", "total"]) == rows(
        reports.session_unique_attendees(t), "event_id = 1", ["id", "position", "name", "session_date", "attendee_count"])
    assert rows(page, "section = 'attendee'", ["id", "position", "name", "total", "session_names", "work_or_field"]) == rows(
        reports.event_attendees(t, "a"), "event_id = 1",
        ["member_id", "position", "full_name_en", "attendance_count", "session_names", "work_or_field"])
    page = pages.session_page(t, 1)
    header, attendees = rows(page, "section = 'session'"), rows(page, "section = 'attendee'")
    assert len(header) == 1 and header[0][6] == len(attendees) > 0
    page = pages.member_page(t, 1)
    assert [r[1] for r in sorted(rows(page, "section = 'profile'", ["position", "label"]))] == MEMBER_FIELDS
    assert rows(page, "section = 'attendance'", ["label", "value", "effective_date", "status", "position"]) == rows(
        reports.member_history(t), "member_id = 1", ["event_name", "session_label", "effective_date", "status", "position"])


def test_unknown_ids_have_empty_pages(t):
    assert pages.event_page(t, 10**9).count() == pages.session_page(t, 10**9).count() == pages.member_page(t, 10**9).count() == 0
    lost = t.with_tables(org_events=t.org_events.where("id != 1"))
    assert pages.event_page(lost, 1).count() == pages.session_page(lost, 1).count() == 0

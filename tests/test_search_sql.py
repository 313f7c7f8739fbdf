"""Searched listings against their check SQL for a range of search texts."""

from __future__ import annotations

import pytest

from rollcall.operators import lookups, reports
from rollcall.plans import sql_text
from rollcall.sources.tables import load_tables
from tests.oracle import assert_same

SEARCHED = {
    "keyword_search_members": lookups.keyword_search_members,
    "active_members": reports.active_members,
    "member_directory": reports.member_directory,
    "event_attendees": reports.event_attendees,
    "session_attendees": reports.session_attendees,
    "session_header": reports.session_header,
    "attendance_log": reports.attendance_log,
    "event_roster": reports.event_roster,
    "survey_response_search": lookups.survey_response_search,
}

TEXTS = ["port", " AN ", "a_e", "%", "o'", "\\", "É", "ا", "\t"]


@pytest.mark.parametrize("name", sorted(SEARCHED))
@pytest.mark.parametrize("q", TEXTS)
def test_search_matches_sql(spark, odd, name, q):
    t = load_tables(spark, odd)
    assert_same(SEARCHED[name](t, q), odd, sql_text(name, q))


@pytest.mark.parametrize("q", ["ali", "ALI", "%", "05", " ", "É"])
def test_member_picker_matches_sql(spark, odd, q):
    t = load_tables(spark, odd)
    assert_same(lookups.member_picker(t, q), odd, sql_text("member_picker", q))

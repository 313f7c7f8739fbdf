"""Each report job against its check SQL, on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from rollcall.plans import reports, sql_text
from tests.oracle import assert_same

JOBS = {
    "dashboard_counts": reports.dashboard_counts,
    "top_members": reports.top_members,
    "event_overview": reports.event_overview,
    "event_directory": reports.event_directory,
    "active_members": reports.active_members,
    "member_directory": reports.member_directory,
    "event_attendees": reports.event_attendees,
    "session_unique_attendees": reports.session_unique_attendees,
    "session_attendance_counts": reports.session_attendance_counts,
    "session_attendees": reports.session_attendees,
    "session_header": reports.session_header,
    "member_history": reports.member_history,
    "session_catalog": reports.session_catalog,
    "attendance_log": reports.attendance_log,
    "event_roster": reports.event_roster,
    "survey_form_counts": reports.survey_form_counts,
    "monthly_activity": reports.monthly_activity,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_report_matches_sql(spark, request, name, folder):
    location = request.getfixturevalue(folder)
    assert_same(JOBS[name](spark, location), location, sql_text(name))

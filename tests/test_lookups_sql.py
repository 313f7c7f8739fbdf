"""Each lookup job against its check SQL, on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from rollcall.plans import lookups, sql_text
from tests.oracle import assert_same

JOBS = {
    name: getattr(lookups, name)
    for name in [
        "keyword_search_members", "member_picker", "member_profile", "attendance_selections",
        "form_questions", "survey_sources", "event_options", "session_options",
        "admin_directory", "survey_response_search",
    ]
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_lookup_matches_sql(spark, request, name, folder):
    location = request.getfixturevalue(folder)
    assert_same(JOBS[name](spark, location), location, sql_text(name))

"""Member changes against a brute-force replay, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

from collections import Counter

import pytest

from rollcall.operators import changes
from rollcall.schema import MEMBER_FIELDS
from rollcall.sources.tables import load_tables, read_batch
from tests.replay import replay_member_changes


def _dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_apply_member_changes_equals_replay(spark, request, folder):
    location = request.getfixturevalue(folder)
    t = load_tables(spark, location)
    batch = read_batch(spark, location, "member_changes")
    want_members, want_attendance, want_rejected = replay_member_changes(
        _dicts(t.members), _dicts(t.attendance), _dicts(t.org_events), _dicts(t.event_sessions), _dicts(batch)
    )
    change = changes.apply_member_changes(t, batch)
    got = {r["id"]: r for r in _dicts(change.rows)}
    assert set(got) == set(want_members)
    for member_id, want in want_members.items():
        assert {c: got[member_id][c] for c in ["id", *MEMBER_FIELDS, "created_at"]} == {
            c: want[c] for c in ["id", *MEMBER_FIELDS, "created_at"]
        }
    triples = lambda rows: Counter((a["member_id"], a["event_id"], a["session_id"], a["status"]) for a in rows)
    assert triples(_dicts(change.tables.attendance)) == triples(want_attendance)
    assert {r["seq"] for r in _dicts(change.rejects)} == want_rejected
    ids = [r["id"] for r in _dicts(change.tables.attendance.select("id"))]
    assert len(ids) == len(set(ids))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_replace_member_attendance_equals_replay(spark, request, folder):
    location = request.getfixturevalue(folder)
    t = load_tables(spark, location)
    batch = read_batch(spark, location, "member_changes")
    members = _dicts(t.members)
    existing = {m["id"] for m in members}
    latest = {}
    for ch in sorted(_dicts(batch), key=lambda r: r["seq"]):
        if ch["action"] == "edit" and ch["member_id"] in existing:
            latest[ch["member_id"]] = ch
    edits = [latest[m] for m in sorted(latest)]
    # Replaying only each member's latest edit as one change per member gives the expected rows.
    _, want_attendance, rejected = replay_member_changes(
        members, _dicts(t.attendance), _dicts(t.org_events), _dicts(t.event_sessions), edits
    )
    replaced = {ch["member_id"] for ch in edits if ch["seq"] not in rejected}
    picks = changes.latest_edit_picks(t, batch)
    result = changes.replace_member_attendance(t, picks)
    got = Counter((a["member_id"], a["event_id"], a["session_id"]) for a in _dicts(result.tables.attendance))
    want = Counter((a["member_id"], a["event_id"], a["session_id"]) for a in want_attendance)
    assert got == want
    assert {r["member_id"] for r in _dicts(result.rows)} <= replaced
    assert {r["member_id"] for r in _dicts(result.rejects)} == {ch["member_id"] for ch in edits if ch["seq"] in rejected}

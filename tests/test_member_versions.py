"""Member versions against a replay that applies one change at a time."""

from __future__ import annotations

import pytest

from rollcall.operators import changes
from rollcall.schema import MEMBER_FIELDS
from rollcall.sources.tables import load_tables, read_batch
from tests.replay import replay_member_changes


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def replay_versions(members, batch, rejected):
    """(member_id, version) to (from_seq, to_seq, changed_at, fields, changed_fields)."""
    lives = {m["id"]: [[None, None, m["created_at"], [m[c] for c in MEMBER_FIELDS], []]] for m in members}
    next_id = max(lives) + 1
    for seq, ch in sorted({ch["seq"]: ch for ch in batch}.items()):
        if seq in rejected:
            continue
        fields = [ch[c] or "" for c in MEMBER_FIELDS]
        if ch["action"] == "insert":
            lives[next_id] = [[seq, None, ch["received_at"], fields, []]]
            next_id += 1
            continue
        versions = lives[ch["member_id"]]
        versions[-1][1] = seq
        if ch["action"] == "edit":
            differing = sorted(c for c, old, new in zip(MEMBER_FIELDS, versions[-1][3], fields) if (old or "") != new)
            versions.append([seq, None, ch["received_at"], fields, differing])
    return {(m, i): v for m, versions in lives.items() for i, v in enumerate(versions, start=1)}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_versions_equal_replay(spark, request, folder):
    location = request.getfixturevalue(folder)
    t, batch = load_tables(spark, location), read_batch(spark, location, "member_changes")
    members = _dicts(t.members)
    final, _, rejected = replay_member_changes(members, [], _dicts(t.org_events), _dicts(t.event_sessions), _dicts(batch))
    versions, rejects = changes.member_versions(t, batch)
    rows = _dicts(versions)
    got = {(r["member_id"], r["version"]): [
        r["from_seq"], r["to_seq"], r["changed_at"], [r[c] for c in MEMBER_FIELDS], r["changed_fields"]] for r in rows}
    assert got == replay_versions(members, _dicts(batch), rejected)
    assert {r["seq"] for r in _dicts(rejects)} == rejected
    current = {r["member_id"]: [r[c] for c in MEMBER_FIELDS] for r in rows if r["to_seq"] is None}
    assert current == {m: [row[c] for c in MEMBER_FIELDS] for m, row in final.items()}


def test_no_changes_leave_one_version_each(spark, sf01):
    t, batch = load_tables(spark, sf01), read_batch(spark, sf01, "member_changes").limit(0)
    versions, rejects = changes.member_versions(t, batch)
    assert versions.where("version = 1 and to_seq is null").count() == versions.count() == t.members.count()
    assert rejects.isEmpty()

"""Merged members against a plain merge of collected rows."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from rollcall.operators.duplicates import merge_duplicate_members
from rollcall.plans import changes
from rollcall.schema import MEMBER_FIELDS
from rollcall.sources.tables import load_tables
from tests.tiny import frame, tiny_tables


def plain(members: list[dict], attendance: list[dict]) -> tuple[dict[int, tuple], list[tuple]]:
    people: dict[str, list[dict]] = {}
    for m in sorted(members, key=lambda m: m["id"]):
        email = (m["email"] or "").lower().strip()
        people.setdefault(email or f"no email {m['id']}", []).append(m)
    kept, into = {}, {}
    for first, *others in people.values():
        fields = [next((p[c] for p in (first, *others) if p[c]), first[c]) for c in MEMBER_FIELDS]
        kept[first["id"]] = (*fields, first["created_at"], [p["id"] for p in others])
        into |= {p["id"]: first["id"] for p in others}
    rows, seen = [], set()
    for a in sorted(attendance, key=lambda a: a["id"]):
        key = (into.get(a["member_id"], a["member_id"]), a["event_id"], a["session_id"])
        if a["session_id"] is None or key not in seen:
            rows.append((a["id"], *key, a["status"], a["notes"]))
        seen.add(key)
    return kept, rows


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_merge_equals_a_plain_one(spark, request, scratch, folder):
    location, output = request.getfixturevalue(folder), os.path.join(scratch, f"merged-{folder}")
    t = load_tables(spark, location)
    kept, rows = plain([r.asDict() for r in t.members.collect()], [r.asDict() for r in t.attendance.collect()])
    found = changes.merge_duplicate_members(spark, location, output)
    counts = Counter(r[1] for r in rows)
    assert {r.id: tuple(r)[1:] for r in found.collect()} == {i: (*m, counts[i]) for i, m in kept.items()}
    after = load_tables(spark, output)
    assert sorted(map(tuple, after.attendance.collect())) == sorted(rows)
    again = merge_duplicate_members(after)
    assert again.added["members"].isEmpty() and again.removed["attendance"].isEmpty()


def test_one_email_in_other_spellings(spark):
    members = [
        {"id": 3, "full_name_en": "Alex", "email": " A@x.example ", "city": "", "phone": "1"},
        {"id": 1, "full_name_en": "", "email": "a@X.example", "city": None},
        {"id": 2, "full_name_en": "Al", "email": "a@x.example", "city": "Northport", "phone": "2"},
        {"id": 4, "full_name_en": "Blair", "email": " "}, {"id": 5, "full_name_en": "Blair", "email": " "},
    ]
    attendance = [{"id": i, "member_id": m, "event_id": 1, "session_id": s} for i, m, s in [(1, 3, 7), (2, 2, 7), (3, 1, None), (4, 3, None), (5, 9, 7)]]
    t = tiny_tables(spark).with_tables(members=frame(spark, "members", members), attendance=frame(spark, "attendance", attendance))
    found = {r.id: r for r in merge_duplicate_members(t).rows.collect()}
    assert set(found) == {1, 4, 5} and found[1].merged_ids == [2, 3] and found[4].merged_ids == []
    assert (found[1].full_name_en, found[1].city, found[1].phone, found[1].attendance_count) == ("Al", "Northport", "2", 3)


def test_attendance_is_not_worked_out_again_for_its_moved_rows(spark):
    members = [{"id": i, "full_name_en": "Alex", "email": "a@x.example"} for i in (1, 2)]
    attendance = [{"id": i, "member_id": i, "event_id": 1, "session_id": None} for i in (1, 2)]
    t = tiny_tables(spark).with_tables(members=frame(spark, "members", members), attendance=frame(spark, "attendance", attendance))
    moved = merge_duplicate_members(t).added["attendance"]
    assert [(r.id, r.member_id) for r in moved.collect()] == [(2, 1)]
    plan = moved._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan

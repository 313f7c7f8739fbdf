"""Brute-force replays of member changes, one change at a time, over collected rows."""

from __future__ import annotations

from rollcall.schema import MEMBER_FIELDS


def _unique_changes(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    return [seen[s] for s in sorted(seen)]


def replay_member_changes(members, attendance, events, sessions, changes):
    """Returns (members by id, attendance triples with status, rejected seqs)."""
    members = {m["id"]: dict(m) for m in members}
    attendance = [dict(a) for a in attendance]
    event_ids = {e["id"] for e in events}
    session_event = {s["id"]: s["event_id"] for s in sessions}
    next_id = max(members) + 1
    rejected = set()

    def rebuild(member_id, change):
        nonlocal attendance
        attendance = [a for a in attendance if a["member_id"] != member_id]
        for e in change["event_ids"] or []:
            attendance.append({"member_id": member_id, "event_id": e, "session_id": None, "status": "Present"})
        seen = set()
        for s in change["session_ids"] or []:
            if s in seen or s not in session_event:
                continue
            seen.add(s)
            attendance.append({"member_id": member_id, "event_id": session_event[s], "session_id": s, "status": "Present"})

    for ch in _unique_changes(changes):
        action = ch["action"]
        picks_ok = all(e in event_ids for e in (ch["event_ids"] or []))
        if action == "insert":
            if not picks_ok:
                rejected.add(ch["seq"])
                continue
            fields = {c: ("" if ch[c] is None else ch[c]) for c in MEMBER_FIELDS}
            members[next_id] = {"id": next_id, **fields, "created_at": ch["received_at"]}
            rebuild(next_id, ch)
            next_id += 1
        elif action == "edit":
            m = ch["member_id"]
            if m not in members or not picks_ok:
                rejected.add(ch["seq"])
                continue
            members[m].update({c: ("" if ch[c] is None else ch[c]) for c in MEMBER_FIELDS})
            rebuild(m, ch)
        elif action == "delete":
            m = ch["member_id"]
            if m not in members:
                rejected.add(ch["seq"])
                continue
            del members[m]
            attendance = [a for a in attendance if a["member_id"] != m]
        else:
            rejected.add(ch["seq"])
    return members, attendance, rejected

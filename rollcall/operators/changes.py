"""Batch inserts, edits and deletes over a snapshot.

Each operator takes the current ``Tables`` and a batch DataFrame and returns a ``Change``:
the new tables, what they gained and lost, and the refused batch rows with a reason. Batches carry ``seq`` as arrival order: new ids follow it, the first insert of a
unique key wins and the last edit of a row wins. Per-row checks of a form post become
one join per batch; deletes cascade along the foreign keys.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.joins import is_small, rows_of
from rollcall.functions.numbering import assign_ids, high_water, with_position
from rollcall.functions.text import strip_text
from rollcall.operators.integrity import insert_unique
from rollcall.operators.surveys import build_questions
from rollcall.operators.sync import latest_per_key
from rollcall.schema import (
    EVENT_FIELDS,
    FORM_FIELDS,
    MEMBER_FIELDS,
    REFERENCES,
    SESSION_FIELDS,
    WRITE_ORDER,
    Tables,
)
from rollcall.session import cut_lineage


@dataclass(frozen=True)
class Change:
    """New tables, the rows a batch added or changed, refused rows and ignored rows.

    ``added`` and ``removed`` say by table which rows and ids make the difference to the tables
    before; a changed row is in both.
    """

    tables: Tables
    rows: DataFrame
    rejects: DataFrame
    ignored: DataFrame | None = None
    inserted: DataFrame | None = None
    added: dict[str, DataFrame] = field(default_factory=dict)
    removed: dict[str, DataFrame] = field(default_factory=dict)


def _changed(
    t: Tables, rows: DataFrame, rejects: DataFrame, added: dict[str, DataFrame], removed: dict[str, DataFrame] | None = None,
    **more: DataFrame,
) -> Change:
    return Change(t.edited(added, removed), rows, rejects, added=added, removed=removed or {}, **more)


def _empty_rejects(spark) -> DataFrame:
    return spark.createDataFrame([], "seq bigint, reason string")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _ids(ids: DataFrame) -> DataFrame:
    return ids.select(F.col(ids.columns[0]).cast("long").alias("id")).filter(F.col("id").isNotNull()).distinct()


def _filled(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def _given(rows: DataFrame, c: str) -> Column:
    """The batch's value of ``c``; an absent column reads as NULL."""
    return F.col(c) if c in rows.columns else F.lit(None).cast("string")


# Deletes ---------------------------------------------------------------------------------


@dataclass(frozen=True)
class Deleted:
    """The tables without the deleted rows, and the ids that each table lost."""

    tables: Tables
    removed: dict[str, DataFrame]
    added: dict[str, DataFrame] = field(default_factory=dict)

    def report(self, before: Tables, names: list[str]) -> DataFrame:
        """Per table: rows removed and rows remaining."""
        parts = []
        for name in names:
            tagged = before.get(name).select(F.lit(True).alias("__before")).unionByName(
                self.tables.get(name).select(F.lit(False).alias("__before"))
            )
            parts.append(
                tagged.agg(
                    (F.count(F.when(F.col("__before"), 1)) - F.count(F.when(~F.col("__before"), 1))).cast("long").alias("removed_rows"),
                    F.count(F.when(~F.col("__before"), 1)).cast("long").alias("remaining_rows"),
                ).select(F.lit(name).alias("table_name"), "removed_rows", "remaining_rows")
            )
        return _union(parts)


def cascade_delete(t: Tables, table: str, ids: DataFrame, keep: DataFrame | None = None) -> Deleted:
    """Deletes rows of ``table`` by id and, transitively, every row referencing them.

    Ids in ``keep`` are spared. Tables are visited parents first, so a row is removed when
    any of its foreign keys names a removed parent row.
    """
    gone: dict[str, DataFrame] = {}
    direct = _ids(ids)
    if keep is not None:
        direct = direct.join(_ids(keep), "id", "left_anti")
    for name in WRITE_ORDER:
        parts = [direct] if name == table else []
        for child, column, parent in REFERENCES:
            if child == name and parent in gone:
                hit = rows_of(t.get(name).select("id", column), gone[parent].withColumnRenamed("id", column), column)
                parts.append(hit.select("id"))
        if parts:
            gone[name] = cut_lineage(_union(parts).filter(F.col("id").isNotNull()).distinct())
    return Deleted(t.edited({}, gone), gone)


def delete_members(t: Tables, ids: DataFrame) -> Deleted:
    return cascade_delete(t, "members", ids)


def delete_events(t: Tables, ids: DataFrame) -> Deleted:
    """Events, their sessions, and attendance pointing at either."""
    return cascade_delete(t, "org_events", ids)


def delete_sessions(t: Tables, ids: DataFrame) -> Deleted:
    """Sessions and the attendance rows naming them; full-event rows stay."""
    return cascade_delete(t, "event_sessions", ids)


def delete_attendance(t: Tables, ids: DataFrame) -> Deleted:
    return cascade_delete(t, "attendance", ids)


def delete_survey_forms(t: Tables, ids: DataFrame) -> Deleted:
    """Forms and their questions; stored responses are never touched."""
    return cascade_delete(t, "survey_forms", ids)


def delete_survey_responses(t: Tables, ids: DataFrame) -> Deleted:
    return cascade_delete(t, "surveys", ids)


def delete_admins(t: Tables, ids: DataFrame, acting: DataFrame | None = None) -> Deleted:
    """Accounts by id; the acting account (``acting``) is never deleted."""
    return cascade_delete(t, "admins", ids, keep=acting)


# Events and sessions ---------------------------------------------------------------------


def add_events(t: Tables, rows: DataFrame) -> Change:
    """Inserts events with consecutive ids by ``seq`` and no code; a NULL name is refused.

    Nothing is stripped and missing fields stay NULL.
    """
    batch = rows.select("seq", *[_given(rows, c).alias(c) for c in EVENT_FIELDS])
    rejects = batch.filter(F.col("name").isNull()).select("seq", F.lit("missing_name").alias("reason"))
    kept = batch.filter(F.col("name").isNotNull())
    added = assign_ids(kept, high_water(t.org_events), [F.col("seq").asc()])
    added = added.select("seq", "id", F.lit(None).cast("string").alias("code"), *EVENT_FIELDS)
    return _changed(t, added, rejects, {"org_events": added})


def _edited(target: DataFrame, edits: DataFrame, fields: list[str]) -> DataFrame:
    """The target rows that edits name, with ``fields`` taken from the latest edit of their id."""
    latest = cut_lineage(latest_per_key(edits.select("id", "seq", *fields), "id", "seq"))
    old = rows_of(target, latest.select("id"), "id").drop(*fields)
    return old.join(latest, "id").select(*target.columns)


def edit_events(t: Tables, rows: DataFrame) -> Change:
    """Overwrites name, date, location, type and notes by id; code stays. Unknown ids do
    nothing."""
    batch = rows.select("seq", F.col("id").cast("long"), *[_given(rows, c).alias(c) for c in EVENT_FIELDS])
    events = _edited(t.org_events, batch, EVENT_FIELDS)
    rejects = batch.join(t.org_events.select("id"), "id", "left_anti").select(
        "seq", F.lit("unknown_event").alias("reason")
    )
    return _changed(t, events, rejects, {"org_events": events}, {"org_events": events})


def add_sessions(t: Tables, rows: DataFrame) -> Change:
    """Inserts sessions with stripped name, date and notes (NULL as '').

    A row whose stripped name is '' or whose event does not exist is refused.
    """
    batch = rows.select(
        "seq", F.col("event_id").cast("long"),
        *[F.coalesce(strip_text(_given(rows, c)), F.lit("")).alias(c) for c in SESSION_FIELDS],
    )
    events = t.org_events.select(F.col("id").alias("event_id"), F.lit(True).alias("__event"))
    checked = batch.join(events.dropDuplicates(["event_id"]), "event_id", "left")
    reason = (
        F.when(F.col("name") == "", F.lit("blank_name"))
        .when(F.col("__event").isNull(), F.lit("unknown_event"))
    )
    checked = checked.withColumn("reason", reason).drop("__event")
    rejects = checked.filter(F.col("reason").isNotNull()).select("seq", "reason")
    kept = checked.filter(F.col("reason").isNull()).drop("reason")
    added = assign_ids(kept, high_water(t.event_sessions), [F.col("seq").asc()]).select(
        "seq", "id", "event_id", *SESSION_FIELDS
    )
    return _changed(t, added, rejects, {"event_sessions": added})


def edit_sessions(t: Tables, rows: DataFrame) -> Change:
    """Sets name, date and notes by id, absent or NULL as '', with no strip or blank check.

    The session keeps its event; an edit of an unknown id is refused.
    """
    batch = rows.select("seq", F.col("id").cast("long"), *[_filled(c).alias(c) if c in rows.columns else F.lit("").alias(c) for c in SESSION_FIELDS])
    sessions = _edited(t.event_sessions, batch, SESSION_FIELDS)
    rejects = batch.join(t.event_sessions.select("id"), "id", "left_anti").select(
        "seq", F.lit("unknown_session").alias("reason")
    )
    return _changed(t, sessions, rejects, {"event_sessions": sessions}, {"event_sessions": sessions})


# Attendance ------------------------------------------------------------------------------

DIGITS = r"^[0-9]+\z"


def _known(parents: DataFrame, rows: DataFrame, key: str, flag: str) -> DataFrame:
    """The ids of ``parents`` with a true ``flag``; of a batch's, only those that its rows name."""
    ids = parents.select(F.col("id").alias(key))
    if not rows.isStreaming:
        ids = rows_of(ids, rows.select(key).where(F.col(key).isNotNull()).distinct(), key)
    return ids.distinct().withColumn(flag, F.lit(True))


def check_marks(t: Tables, marks: DataFrame) -> DataFrame:
    """Each check-in parsed and checked, with ``reason`` NULL when it is valid.

    ``member_id`` and ``session_id`` arrive as text: '' as the session means the whole
    event; otherwise both must be decimal digits naming existing rows. A mark is refused when
    its member is missing, not a number or unknown, or its event or session is unknown; the
    session need not belong to the event. Only joins with the static tables are used, so
    this works on a stream as well as on a batch.
    """
    m = marks.select(
        "seq", F.col("event_id").cast("long").alias("event_id"),
        F.col("member_id").cast("string").alias("__member"),
        F.col("session_id").cast("string").alias("__session"),
    )
    member_ok = F.col("__member").rlike(DIGITS)
    session_blank = F.col("__session").isNull() | (F.col("__session") == "")
    parsed = m.select(
        "seq", "event_id", "__member",
        F.when(member_ok, F.col("__member").try_cast("long")).alias("member_id"),
        F.when(~session_blank & F.col("__session").rlike(DIGITS), F.col("__session").try_cast("long")).alias("session_id"),
        session_blank.alias("__whole"),
    )
    members = _known(t.members, parsed, "member_id", "__m")
    events = _known(t.org_events, parsed, "event_id", "__e")
    sessions = _known(t.event_sessions, parsed, "session_id", "__s")
    checked = (
        parsed.join(members, "member_id", "left")
        .join(events, "event_id", "left")
        .join(sessions, "session_id", "left")
    )
    reason = (
        F.when(F.col("__member").isNull() | (F.col("__member") == ""), F.lit("missing_member"))
        .when(F.col("member_id").isNull(), F.lit("bad_member_id"))
        .when(F.col("__m").isNull(), F.lit("unknown_member"))
        .when(F.col("__e").isNull(), F.lit("unknown_event"))
        .when(~F.col("__whole") & F.col("__s").isNull(), F.lit("unknown_session"))
    )
    return checked.select("seq", "member_id", "event_id", "session_id", reason.alias("reason"))


def record_attendance(t: Tables, marks: DataFrame) -> Change:
    """Adds check-ins with status 'Present', ignoring repeated session check-ins.

    A session mark is ignored when the table or an earlier mark already holds its
    (member, event, session); whole-event marks always add a row. Copies of a ``seq`` count
    once. See ``check_marks`` for what is refused.
    """
    # Every output (added rows, rejects, ignored marks, the new table) reads these decisions.
    checked = cut_lineage(check_marks(t, marks.dropDuplicates(["seq"])))
    rejects = checked.filter(F.col("reason").isNotNull()).select("seq", "reason")
    valid = checked.filter(F.col("reason").isNull()).select("seq", "member_id", "event_id", "session_id")
    # The table is searched for the marks' keys once, for added and ignored marks together.
    flagged = cut_lineage(insert_unique(t.attendance, valid, ["member_id", "event_id", "session_id"], order="seq").flagged)
    added = assign_ids(flagged.where("admitted"), high_water(t.attendance), [F.col("seq").asc()]).select(
        "seq", "id", "member_id", "event_id", "session_id",
        F.lit("Present").alias("status"), F.lit(None).cast("string").alias("notes"),
    )
    ignored = flagged.where("not admitted").select("seq", F.lit("already_recorded").alias("reason"), "member_id", "event_id", "session_id")
    return _changed(t, added, rejects, {"attendance": added}, ignored=ignored)


def rebuilt_attendance(picks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Attendance rows from picks (``member_id``, ``event_ids``, ``session_ids``, ``seq``).

    One full-event row per picked event id, repeats kept, and one row per distinct picked
    session that exists, under that session's event. Unknown sessions are skipped. Rows
    carry (seq, kind, position) so that new ids can follow them.
    """
    events = picks.select(
        "seq", "member_id",
        F.posexplode(F.coalesce("event_ids", F.array().cast("array<bigint>"))).alias("pos", "event_id"),
    ).select(
        "seq", "member_id", "event_id", F.lit(None).cast("long").alias("session_id"),
        F.lit(0).alias("kind"), "pos",
    )
    picked = picks.select(
        "seq", "member_id",
        F.posexplode(F.array_distinct(F.coalesce("session_ids", F.array().cast("array<bigint>")))).alias("pos", "session_id"),
    )
    known = sessions.select(F.col("id").alias("session_id"), "event_id").dropDuplicates(["session_id"])
    by_session = picked.join(known, "session_id").select(
        "seq", "member_id", "event_id", "session_id", F.lit(1).alias("kind"), "pos"
    )
    return events.unionByName(by_session)


def _attendance_rows(rebuilt: DataFrame, after: int) -> DataFrame:
    numbered = assign_ids(rebuilt, after, [F.col("seq").asc(), F.col("kind").asc(), F.col("pos").asc()])
    return numbered.select(
        "id", "member_id", "event_id", "session_id", F.lit("Present").alias("status"),
        F.lit(None).cast("string").alias("notes"),
    )


def bad_pick_seqs(changes: DataFrame, events: DataFrame) -> DataFrame:
    """Seqs of changes picking an event id that does not exist."""
    picked = changes.select("seq", F.explode(F.coalesce("event_ids", F.array().cast("array<bigint>"))).alias("event_id"))
    known = events.select(F.col("id").alias("event_id")).distinct()
    return picked.join(known, "event_id", "left_anti").select("seq").distinct().withColumn("__bad_pick", F.lit(True))


def replace_member_attendance(t: Tables, picks: DataFrame) -> Change:
    """Rebuilds the attendance of members from their picks, dropping their previous rows.

    ``picks`` holds one row per member (``member_id``, ``event_ids``, ``session_ids`` and a
    ``seq`` for ordering new ids). A member picking an unknown event is skipped and keeps
    its rows; an empty pick list leaves none.
    """
    bad = bad_pick_seqs(picks, t.org_events)
    checked = picks.join(bad, "seq", "left")
    skipped = checked.filter(F.col("__bad_pick")).select("member_id", "seq", F.lit("unknown_event").alias("reason"))
    kept = cut_lineage(checked.filter(F.col("__bad_pick").isNull()).drop("__bad_pick"))
    rows = _attendance_rows(rebuilt_attendance(kept, t.event_sessions), high_water(t.attendance))
    before = rows_of(t.attendance, kept.select("member_id").distinct(), "member_id")
    return _changed(t, rows, skipped, {"attendance": rows}, {"attendance": before})


def latest_edit_picks(t: Tables, changes: DataFrame) -> DataFrame:
    """Per existing member named by an edit, the picks of its highest-seq edit."""
    edits = changes.filter(F.col("action") == "edit").dropDuplicates(["seq"]).select(
        "member_id", "seq", "event_ids", "session_ids"
    )
    latest = latest_per_key(edits, "member_id", "seq")
    return latest.join(t.members.select(F.col("id").alias("member_id")), "member_id", "left_semi")


# Members ---------------------------------------------------------------------------------


def decided_changes(t: Tables, changes: DataFrame, numbered: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Which member changes take effect: the accepted inserts with their ids, every edit and delete
    with its ``__accepted`` mark, and the refused changes as (seq, reason).

    The rules are those of ``apply_member_changes``.
    """
    ch = changes.dropDuplicates(["seq"])
    bad = bad_pick_seqs(ch.filter(F.col("action") != "delete"), t.org_events)
    # Inserts, named changes and rejects all read the deduplicated, checked batch.
    ch = cut_lineage(
        ch.join(bad, "seq", "left").withColumn("__picks_ok", F.col("__bad_pick").isNull()).drop("__bad_pick")
    )

    inserts = ch.filter((F.col("action") == "insert") & F.col("__picks_ok"))
    inserted = inserts if numbered else assign_ids(
        inserts.drop("member_id"), high_water(t.members), [F.col("seq").asc()], name="member_id")
    named = ch.filter(F.col("action").isin("edit", "delete"))
    existing = rows_of(t.members.select(F.col("id").alias("member_id")), named.select("member_id").distinct(), "member_id")
    lifecycle = (
        existing.withColumn("__born", F.lit(None).cast("long"))
        .unionByName(inserted.select("member_id", F.col("seq").alias("__born")))
        .dropDuplicates(["member_id"])
        .withColumn("__known", F.lit(True))
    )
    named = named.join(lifecycle, "member_id", "left")
    exists = F.col("__known").isNotNull() & (F.col("__born").isNull() | (F.col("seq") > F.col("__born")))
    first_delete = (
        named.filter((F.col("action") == "delete") & exists)
        .groupBy("member_id").agg(F.min("seq").alias("__ended"))
    )
    named = named.join(first_delete, "member_id", "left")
    alive = exists & (F.col("__ended").isNull() | (F.col("seq") <= F.col("__ended")))
    accepted = (
        F.when(~alive, F.lit(False))
        .when(F.col("action") == "delete", F.col("seq") == F.col("__ended"))
        .otherwise(F.col("__picks_ok"))
    )
    # The per-change decisions feed members, attendance and rejects alike.
    named = cut_lineage(named.withColumn("__accepted", accepted))
    # A refused change either names no member at all, names one absent at that point, or is
    # an edit picking an unknown event.
    reason_named = (
        F.when(F.col("__known").isNull(), F.lit("unknown_member"))
        .when(~alive, F.lit("absent_member"))
        .otherwise(F.lit("unknown_event"))
    )
    rejects = _union([
        ch.filter((F.col("action") == "insert") & ~F.col("__picks_ok")).select("seq", F.lit("unknown_event").alias("reason")),
        named.filter(~F.col("__accepted")).select("seq", reason_named.alias("reason")),
        ch.filter(~F.col("action").isin("insert", "edit", "delete") | F.col("action").isNull()).select("seq", F.lit("unknown_action").alias("reason")),
    ])
    return inserted, named, rejects


def apply_member_changes(t: Tables, changes: DataFrame, numbered: bool = False, attendance_after: int | None = None) -> Change:
    """Applies member inserts, edits and deletes in ``seq`` order, with their picks.

    Inserts take ids above the current largest, in seq order, and their ``received_at`` as
    creation time. Edits overwrite all 13 text fields (NULL as '', nothing stripped) and keep
    id and creation time. Deletes remove the member and its attendance. A change is refused
    with no effect when it names a member absent at that point or picks an unknown event.
    After an insert or edit the member's attendance is rebuilt from its picks.

    Rather than replaying changes one by one, each member's history is resolved with
    aggregates: the first accepted delete after the member exists ends it, edits in between
    are accepted, and the last accepted insert or edit fixes fields and attendance.

    To apply a part of the changes to a part of the tables, give inserts their ids in ``member_id``
    (``numbered``) and say after which id new attendance is numbered.
    """
    inserted, named, rejects = decided_changes(t, changes, numbered)

    # The last accepted insert or edit of each member fixes its fields and its attendance.
    writes = _union([
        inserted.select("member_id", "seq", *MEMBER_FIELDS, "event_ids", "session_ids"),
        named.filter(F.col("__accepted") & (F.col("action") == "edit")).select(
            "member_id", "seq", *MEMBER_FIELDS, "event_ids", "session_ids"),
    ])
    newest = writes.groupBy("member_id").agg(F.max("seq").alias("seq"))
    last = cut_lineage(writes.join(newest, ["member_id", "seq"], "left_semi"))
    deleted = named.where(F.col("__accepted") & (F.col("action") == "delete")).select("member_id")

    last_fields = last.select(
        F.col("member_id").alias("id"), *[_filled(c).alias(c) for c in MEMBER_FIELDS]
    )
    created = _union([
        rows_of(t.members.select("id", "created_at"), last.select(F.col("member_id").alias("id")), "id"),
        inserted.select(F.col("member_id").alias("id"), F.col("received_at").cast("timestamp_ntz").alias("created_at")),
    ])
    written = last_fields.join(created, "id", "left").select("id", *MEMBER_FIELDS, "created_at")
    written = written.join(deleted.withColumnRenamed("member_id", "id"), "id", "left_anti")

    survivors = last.join(deleted, "member_id", "left_anti")
    attendance_after = high_water(t.attendance) if attendance_after is None else attendance_after
    rebuilt = _attendance_rows(rebuilt_attendance(survivors, t.event_sessions), attendance_after)
    # Only these members' rows are read closely and replaced; nothing else is written again.
    touched = _union([last.select("member_id"), deleted]).distinct()
    added = {"members": written, "attendance": rebuilt}
    removed = {"members": touched.withColumnRenamed("member_id", "id"), "attendance": rows_of(t.attendance, touched, "member_id")}
    tables = t.edited(added, removed)
    inserted_ids = inserted.select("member_id", F.col("seq").alias("insert_seq"))
    return Change(tables, tables.members, rejects, inserted=inserted_ids, added=added, removed=removed)


def member_versions(t: Tables, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every version of every member's details, and the refused changes.

    Version 1 is the stored row or the accepted insert, and each accepted edit makes the next one.
    ``from_seq`` is the change that made a version (NULL for stored rows) and ``to_seq`` the edit or delete
    that ended it (NULL while it holds). ``changed_fields`` names the text fields that differ from the version before;
    NULL and '' count as equal.

    Only members with accepted changes are numbered and compared. Versions meet their neighbours by member
    and version, so a member with very many changes is spread like any other rows. Of stored rows that share
    the id of a changed member, the least one counts.
    """
    inserted, named, rejects = decided_changes(t, changes)
    accepted = named.where("__accepted")
    stored = t.members.select(
        F.col("id").alias("member_id"), F.lit(None).cast("long").alias("from_seq"), F.col("created_at").alias("changed_at"), *MEMBER_FIELDS)
    touched = accepted.select("member_id").distinct()
    whole = F.struct("changed_at", *MEMBER_FIELDS)
    before = rows_of(stored, touched, "member_id").groupBy("member_id", "from_seq").agg(F.min(whole).alias("row")).select(
        "member_id", "from_seq", "row.*")
    written = [
        df.select("member_id", F.col("seq").alias("from_seq"), F.col("received_at").cast("timestamp_ntz").alias("changed_at"),
                  *[_filled(c).alias(c) for c in MEMBER_FIELDS], (F.col("action") == "delete").alias("__end"))
        for df in (inserted, accepted)
    ]
    steps = _union([before.withColumn("__end", F.lit(False)), *written])
    steps = with_position(steps, ["from_seq"], partition_by=["member_id"], name="version")

    later = steps.select("member_id", (F.col("version") - 1).alias("version"), F.col("from_seq").alias("to_seq"))
    earlier = steps.select("member_id", (F.col("version") + 1).alias("version"), F.struct(*MEMBER_FIELDS).alias("__before"))
    differing = F.array_compact(F.array(*[
        F.when(F.coalesce(c, F.lit("")) != F.coalesce(f"__before.{c}", F.lit("")), F.lit(c)) for c in sorted(MEMBER_FIELDS)]))
    none = F.array().cast("array<string>")
    columns = ["member_id", "version", "from_seq", "to_seq", "changed_at", *MEMBER_FIELDS, "changed_fields"]
    changed = steps.where("not __end").join(later, ["member_id", "version"], "left").join(earlier, ["member_id", "version"], "left")
    changed = changed.withColumn("changed_fields", F.when(F.col("__before").isNull(), none).otherwise(differing)).select(columns)

    untouched = stored.join(F.broadcast(touched) if is_small(touched) else touched, "member_id", "left_anti").withColumns({
        "version": F.lit(1).cast("long"), "to_seq": F.lit(None).cast("long"), "changed_fields": none})
    return changed.unionByName(untouched.select(columns)), rejects


# Survey forms ----------------------------------------------------------------------------


def add_survey_forms(t: Tables, rows: DataFrame, now: dt.datetime | Column) -> Change:
    """Creates forms (missing fields as '') with the question rows of their lists.

    Form ids follow ``seq`` above the current largest; question ids continue the questions'
    largest id in (seq, sort_order) order. ``created_at`` is ``now``.
    """
    stamp = now if isinstance(now, Column) else F.lit(now).cast("timestamp_ntz")
    batch = rows.select("seq", *[F.coalesce(_given(rows, c), F.lit("")).alias(c) for c in FORM_FIELDS], "question_texts", "field_types")
    forms = assign_ids(batch, high_water(t.survey_forms), [F.col("seq").asc()])
    forms = forms.withColumn("created_at", stamp.cast("timestamp_ntz"))
    questions = build_questions(forms.select(F.col("id").alias("survey_form_id"), "seq", "question_texts", "field_types"))
    new_questions = _question_rows(questions, forms, high_water(t.survey_questions))
    counts = new_questions.groupBy(F.col("survey_form_id").alias("id")).agg(F.count(F.lit(1)).alias("question_count"))
    out = forms.join(counts, "id", "left").select(
        "seq", "id", *FORM_FIELDS, "created_at", F.coalesce("question_count", F.lit(0)).cast("long").alias("question_count")
    )
    return _changed(t, out, _empty_rejects(rows.sparkSession), {"survey_forms": forms, "survey_questions": new_questions})


def _question_rows(questions: DataFrame, forms: DataFrame, after: int) -> DataFrame:
    """Question rows with ids continuing from ``after`` in (seq, sort_order) order."""
    with_seq = questions.join(forms.select(F.col("id").alias("survey_form_id"), F.col("seq").alias("__seq")), "survey_form_id")
    return assign_ids(with_seq, after, [F.col("__seq").asc(), F.col("sort_order").asc()]).select(
        "id", "survey_form_id", "question_text", "field_key", "field_type", "sort_order"
    )


def edit_survey_forms(t: Tables, rows: DataFrame) -> Change:
    """Overwrites forms and replaces all their questions; responses are untouched.

    The five fields are set (NULL as ''), id and creation time stay. Questions are rebuilt
    from the new lists. An edit of an unknown id is refused.
    """
    batch = rows.select(
        "seq", F.col("id").cast("long"),
        *[F.coalesce(_given(rows, c), F.lit("")).alias(c) for c in FORM_FIELDS],
        "question_texts",
        (F.col("field_types") if "field_types" in rows.columns else F.array().cast("array<string>")).alias("field_types"),
    )
    known = batch.join(t.survey_forms.select("id"), "id", "left_semi")
    rejects = batch.join(t.survey_forms.select("id"), "id", "left_anti").select("seq", F.lit("unknown_form").alias("reason"))
    latest = latest_per_key(known, "id", "seq")
    forms = _edited(t.survey_forms, latest, FORM_FIELDS)
    questions = build_questions(latest.select(F.col("id").alias("survey_form_id"), "question_texts", "field_types"))
    new_questions = _question_rows(questions, latest, high_water(t.survey_questions))
    before = rows_of(t.survey_questions, latest.select(F.col("id").alias("survey_form_id")), "survey_form_id")
    return _changed(t, new_questions, rejects, {"survey_forms": forms, "survey_questions": new_questions},
                    {"survey_forms": forms, "survey_questions": before})



def _member_posts(rows: DataFrame, action: str, now: dt.datetime | Column | None) -> DataFrame:
    """Member form posts shaped as member changes: absent fields and picks are NULL."""
    if now is None:
        stamp = F.current_timestamp().cast("timestamp_ntz")
    elif isinstance(now, Column):
        stamp = now
    else:
        stamp = F.lit(now).cast("timestamp_ntz")
    member_id = F.col("id").cast("long") if action == "edit" else F.lit(None).cast("long")
    picks = [
        (F.col(c) if c in rows.columns else F.lit(None)).cast("array<bigint>").alias(c)
        for c in ("event_ids", "session_ids")
    ]
    return rows.select(
        F.col("seq").cast("long"), F.lit(action).alias("action"), member_id.alias("member_id"),
        *[_given(rows, c).alias(c) for c in MEMBER_FIELDS], *picks, stamp.alias("received_at"),
    )


def add_members(t: Tables, rows: DataFrame, now: dt.datetime | Column | None = None) -> Change:
    """Inserts members from form posts (``seq``, the 13 fields, optional picks).

    Missing fields become '', nothing is stripped or de-duplicated, ids follow ``seq`` and
    ``created_at`` is ``now``; the picks become the new members' attendance.
    """
    return apply_member_changes(t, _member_posts(rows, "insert", now))


def edit_members(t: Tables, rows: DataFrame) -> Change:
    """Overwrites members from form posts (``seq``, ``id``, the 13 fields, picks).

    All 13 fields are replaced (missing as ''), id and creation time stay, unknown ids are
    refused, and the member's attendance is rebuilt from the picks.
    """
    return apply_member_changes(t, _member_posts(rows, "edit", None))


@dataclass(frozen=True)
class AddedMembers:
    """New members with their post's ``seq``, their new attendance, and refused posts."""

    members: DataFrame
    attendance: DataFrame
    rejects: DataFrame


def new_members(t: Tables, posts: DataFrame) -> AddedMembers:
    """The members and attendance that form posts add, without touching what is stored.

    ``posts`` has ``seq``, the 13 fields, ``event_ids``, ``session_ids`` and ``received_at``, which
    becomes the creation time. A post that picks an unknown event is refused whole. NULL fields
    become ''; a NULL list or element picks nothing.
    """
    picks = [F.array_compact(c).alias(c) for c in ("event_ids", "session_ids")]
    posts = posts.dropDuplicates(["seq"]).select("seq", *[_filled(c).alias(c) for c in MEMBER_FIELDS], *picks, "received_at")
    checked = posts.join(bad_pick_seqs(posts, t.org_events), "seq", "left")
    rejects = checked.where("__bad_pick").select("seq", F.lit("unknown_event").alias("reason"))
    kept = checked.where("__bad_pick is null").drop("__bad_pick")
    members = cut_lineage(assign_ids(kept, high_water(t.members), [F.col("seq").asc()]))
    picked = members.select("seq", F.col("id").alias("member_id"), "event_ids", "session_ids")
    attendance = _attendance_rows(rebuilt_attendance(picked, t.event_sessions), high_water(t.attendance))
    created = F.col("received_at").cast("timestamp_ntz").alias("created_at")
    return AddedMembers(members.select("seq", "id", *MEMBER_FIELDS, created), attendance, rejects)


def with_picks(members: DataFrame, attendance: DataFrame) -> DataFrame:
    """``members`` with ``event_ids`` and ``session_ids`` of their attendance, in ascending order."""
    none = F.array().cast("array<bigint>")
    picks = attendance.groupBy(F.col("member_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.when(F.col("session_id").isNull(), F.col("event_id")))).alias("event_ids"),
        F.array_sort(F.collect_list("session_id")).alias("session_ids"),
    )
    return members.join(picks, "id", "left").select(
        *members.columns, *[F.coalesce(c, none).alias(c) for c in ("event_ids", "session_ids")])


# Accounts --------------------------------------------------------------------------------


def new_admins(t: Tables, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accounts that form posts add, and refused posts with a reason.

    Username, full name and role lose surrounding white space; a blank role becomes 'admin'. In
    ``seq`` order a post is refused without a username or password hash, or if its username is
    taken by an account or an accepted post; case counts.
    """
    stripped = {c: F.coalesce(strip_text(c), F.lit("")) for c in ("username", "full_name", "role")}
    posts = posts.dropDuplicates(["seq"]).withColumns(stripped)
    posts = posts.withColumn("role", F.when(F.col("role") == "", "admin").otherwise(F.col("role")))
    reason = F.when(F.col("username") == "", "missing_username").when(_filled("password_hash") == "", "missing_password")
    checked = posts.withColumn("reason", reason)
    admission = insert_unique(t.admins, checked.where("reason is null").drop("reason"), ["username"])
    added = assign_ids(admission.admitted, high_water(t.admins), [F.col("seq").asc()])
    rejects = checked.where("reason is not null").select("seq", "reason").union(admission.refused.select("seq", "reason"))
    return added.select("seq", "id", "username", "password_hash", "full_name", "role", "created_at"), rejects

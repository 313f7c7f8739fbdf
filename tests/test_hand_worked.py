"""Hand-worked cases on the tiny snapshot: row values and row order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rollcall.functions import numbering
from rollcall.functions.text import PERSON_COLUMNS, keyword_filter
from rollcall.operators import changes, lookups, reports, surveys, sync
from tests.tiny import tiny_tables


@pytest.fixture(scope="module")
def t(spark):
    return tiny_tables(spark)


def by_position(df, *cols, position="position"):
    return [tuple(r[c] for c in cols) for r in df.orderBy(position).collect()]


def test_dashboard_counts(t):
    assert tuple(reports.dashboard_counts(t).first()) == (4, 3, 3, 7, 3)


def test_top_members_counts_idle_members_as_zero(t):
    got = {r["id"]: (r["total_attendances"], r["total_events"]) for r in reports.top_members(t).collect()}
    assert got == {1: (3, 1), 2: (3, 2), 3: (1, 1), 4: (0, 0)}
    assert by_position(reports.top_members(t), "id") == [(1,), (2,), (3,), (4,)]


def test_active_members_order_and_event_names(t):
    rows = reports.active_members(t)
    assert by_position(rows, "id", position="activity_rank") == [(2,), (1,), (3,), (4,)]
    names = {r["id"]: r["events_attended"] for r in rows.collect()}
    assert names[2] == "Coding" and names[4] is None


def test_active_members_search_is_stripped_and_ranks_after_filtering(t):
    rows = reports.active_members(t, " PORT ")
    assert by_position(rows, "id", "activity_rank", position="activity_rank") == [(1, 1), (3, 2)]


def test_event_overview(t):
    got = {r["id"]: (r["unique_attendees"], r["total_records"]) for r in reports.event_overview(t).collect()}
    assert got == {1: (2, 5), 2: (2, 2), 3: (0, 0)}


def test_event_attendees_keep_repeated_full_event_rows(t):
    got = {
        (r["event_id"], r["member_id"]): (r["attendance_count"], r["session_names"], r["attendee_total"])
        for r in reports.event_attendees(t).collect()
    }
    assert got[(1, 1)] == (3, "Full event, Full event, Intro", 2)
    assert got[(1, 2)] == (2, "Intro, Lab", 2)


def test_session_counts_differ_by_distinct_members(t):
    unique = {r["id"]: r["attendee_count"] for r in reports.session_unique_attendees(t).collect()}
    rows = {r["id"]: r["attendance_count"] for r in reports.session_attendance_counts(t).collect()}
    assert unique[1] == 2 and rows[1] == 3
    listed = [r["member_id"] for r in reports.session_attendees(t).filter("session_id = 1").collect()]
    assert sorted(listed) == [1, 2, 2]


def test_event_roster_order(t):
    roster = reports.event_roster(t).filter("event_id = 1")
    assert by_position(roster, "attendance_id") == [(1,), (2,), (6,), (3,), (4,)]


def test_attendance_log_effective_date(t):
    row = reports.attendance_log(t).filter("attendance_id = 6").first()
    assert row["effective_date"] == "2024-03-01" and row["session_label"] == "Lab"


def test_member_directory_work_or_field(t):
    row = reports.member_directory(t).filter("id = 1").first()
    assert row["work_or_field"] == "Biology"


@pytest.mark.parametrize(
    "q, ids",
    [("a_ex", {1, 4}), ("%", {1, 2, 3, 4}), ("\\", {4}), ("émile", set()), ("  ", {1, 2, 3, 4})],
)
def test_keyword_search_like_semantics(t, q, ids):
    assert {r["id"] for r in keyword_filter(t.members, q, PERSON_COLUMNS).collect()} == ids


@pytest.mark.parametrize("q, ids", [("émile", {3}), ("%", set()), ("ALEX", {1, 4}), ("", {1, 2, 3, 4})])
def test_member_picker_is_literal_and_unicode_lower_cased(t, q, ids):
    assert {r["id"] for r in lookups.member_picker(t, q).collect()} == ids


def test_form_counts_match_titles_exactly(t):
    got = {r["id"]: r["response_count"] for r in reports.survey_form_counts(t).collect()}
    assert got == {1: 2, 2: 2, 3: 0}


def _marks(spark, rows):
    # Made-up check-ins: (seq, member, event, session) with ids as text, '' as no session.
    return spark.createDataFrame(
        [(seq, e, m, s, None, None) for seq, m, e, s in rows],
        "seq bigint, event_id bigint, member_id string, session_id string, marked_at timestamp_ntz, marked_by string",
    )


def test_record_attendance_ignores_repeated_sessions_and_refuses_unknown_ones(spark, t):
    marks = _marks(spark, [(1, "1", 1, "1"), (2, "1", 1, ""), (3, "4", 1, "2"), (4, "4", 1, "2"), (5, "4", 1, "99"), (6, "", 1, "")])
    change = changes.record_attendance(t, marks)
    added = sorted((r["member_id"], r["event_id"], r["session_id"]) for r in change.rows.collect())
    assert added == sorted([(1, 1, None), (4, 1, 2)])
    assert {r["seq"]: r["reason"] for r in change.rejects.collect()} == {5: "unknown_session", 6: "missing_member"}
    assert change.tables.attendance.count() == 9
    assert sorted(r["id"] for r in change.rows.collect()) == [8, 9]


def test_replace_member_attendance_keeps_only_existing_sessions(spark, t):
    picks = spark.createDataFrame([(1, 2, [], [1, 99])], "seq bigint, member_id bigint, event_ids array<bigint>, session_ids array<bigint>")
    result = changes.replace_member_attendance(t, picks)
    rows = result.tables.attendance
    assert rows.count() == 5
    assert [tuple(r) for r in rows.filter("member_id = 2").select("event_id", "session_id", "status").collect()] == [(1, 1, "Present")]


def test_delete_event_cascades_through_sessions(spark, t):
    ids = spark.createDataFrame([(1,)], "id bigint")
    after = changes.delete_events(t, ids).tables
    assert {r["id"] for r in after.event_sessions.collect()} == {3}
    assert {r["id"] for r in after.attendance.collect()} == {7}


def test_delete_session_leaves_full_event_rows(spark, t):
    after = changes.delete_sessions(t, spark.createDataFrame([(1,)], "id bigint")).tables
    assert {r["id"] for r in after.attendance.collect()} == {1, 2, 6, 7}


def test_delete_form_keeps_responses(spark, t):
    after = changes.delete_survey_forms(t, spark.createDataFrame([(1,)], "id bigint")).tables
    assert after.survey_questions.count() == 0 and after.surveys.count() == 3


def test_build_questions_keeps_positions_of_blank_texts(spark):
    forms = spark.createDataFrame([(1, [" A ", "\t", "B"], ["date"])], "survey_form_id bigint, question_texts array<string>, field_types array<string>")
    got = [tuple(r) for r in surveys.build_questions(forms).orderBy("sort_order").collect()]
    assert got == [(1, "A", "custom_1", "date", 1), (1, "B", "custom_3", "text", 3)]


def test_classify_questions_by_substring(t):
    got = [r["answer_key"] for r in surveys.classify_questions(t.survey_questions).orderBy("id").collect()]
    assert got == ["city", "full_name", "full_name", "field_work", "custom_5", "custom_6"]


def test_first_question_of_a_field_wins_and_raw_answers_join_the_rest(spark, t):
    subs = spark.createDataFrame([(10, 1, None)], "submission_id bigint, form_id bigint, submitted_at timestamp_ntz")
    answers = spark.createDataFrame(
        [(10, q, a) for q, a in zip(range(1, 7), ["X", "Sam", "Central", "Fun", "0", ""])],
        "submission_id bigint, question_id bigint, answer string",
    )
    row = surveys.ingest_survey_submissions(t, subs, answers).responses.first()
    assert row["full_name"] == "Sam" and row["city"] == "X" and row["field_work"] == "Fun"
    assert row["raw_answers"] == "Sam | X | Fun | Rating: 0"
    assert row["id"] == 4


def test_upsert_overwrites_nulls_and_keeps_target_only_columns(spark, t):
    source = spark.createDataFrame([(1, "Alex", None)], "id bigint, full_name_en string, city string")
    merged = {r["id"]: r for r in sync.upsert_by_id(t.members, source).collect()}
    assert merged[1]["city"] is None and merged[1]["field_of_study"] == "Biology" and merged[1]["work"] == ""
    assert merged[2]["city"] is None and merged[3]["city"] == "Southport" and merged[4]["city"] == "A\\B"


def test_high_water_of_an_empty_table_is_one(t):
    got = {r["table_name"]: (r["high_water"], r["next_id"]) for r in sync.id_high_water(t).collect()}
    assert got["attendance"] == (7, 8) and got["admins"] == (1, 2)


def test_positions_are_unique_and_dense_under_a_hot_group(spark):
    # Made-up rows: one group holds a third of all rows, spread over many partitions.
    from rollcall.functions.numbering import with_position

    rows = [(i, 0 if i % 3 == 0 else i % 50, f"n{i % 7}") for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, g bigint, name string").repartition(7)
    out = with_position(df, [F.col("name").asc(), F.col("id").asc()], partition_by=["g"], total="total").collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["g"], []).append((r["name"], r["id"], r["position"], r["total"]))
    for g, items in by_group.items():
        ordered = sorted(items)
        assert [p for _, _, p, _ in ordered] == list(range(1, len(items) + 1))
        assert {tot for *_, tot in items} == {len(items)}
    whole = with_position(df, [F.col("name").desc(), F.col("id").asc()]).collect()
    assert sorted(r["position"] for r in whole) == list(range(1, 3001))
    assert [r["id"] for r in sorted(whole, key=lambda r: r["position"])] == [
        i for _, i in sorted(((r[2], r[0]) for r in rows), key=lambda x: (-int(x[0][1:]), x[1]))
    ]


def test_add_members_fills_missing_fields_and_attendance(spark, t):
    # Made-up member form posts.
    posts = spark.createDataFrame(
        [(1, "Dana", None, [1, 1], [3]), (2, "Eli ", "x@example.org", None, None)],
        "seq bigint, full_name_en string, email string, event_ids array<bigint>, session_ids array<bigint>",
    )
    change = changes.add_members(t, posts, now=__import__("datetime").datetime(2026, 1, 1))
    added = {r["id"]: r for r in change.rows.filter("id > 4").collect()}
    assert sorted(added) == [5, 6]
    assert added[5]["email"] == "" and added[6]["full_name_en"] == "Eli " and added[6]["city"] == ""
    rows = sorted(
        (r["event_id"], r["session_id"]) for r in change.tables.attendance.filter("member_id = 5").collect()
    )
    assert rows == [(1, None), (1, None), (2, 3)]


def test_edit_members_refuses_unknown_ids(spark, t):
    posts = spark.createDataFrame([(1, 2, "Blair B", [], []), (2, 99, "Ghost", [], [])],
                                  "seq bigint, id bigint, full_name_en string, event_ids array<bigint>, session_ids array<bigint>")
    change = changes.edit_members(t, posts)
    assert {r["seq"] for r in change.rejects.collect()} == {2}
    edited = change.rows.filter("id = 2").first()
    assert edited["full_name_en"] == "Blair B" and edited["work"] == ""
    assert change.tables.attendance.filter("member_id = 2").count() == 0


def test_deleting_accounts_spares_the_acting_one(spark):
    from rollcall.schema import Tables
    from tests.tiny import frame

    admins = frame(spark, "admins", [{"id": i, "username": f"user{i}", "password_hash": "x"} for i in (1, 2, 3)])
    t = tiny_tables(spark)
    t = Tables(**{**{n: t.get(n) for n in t.names()}, "admins": admins})
    ids = spark.createDataFrame([(1,), (2,)], "id bigint")
    after = changes.delete_admins(t, ids, acting=spark.createDataFrame([(2,)], "id bigint")).tables
    assert {r["id"] for r in after.admins.collect()} == {2, 3}


def test_insert_unique_lets_null_keys_through(spark, t):
    from rollcall.operators import integrity

    rows = spark.createDataFrame(
        [(1, 1, 1, None), (2, 1, 1, None), (3, 1, 1, 1), (4, 2, 2, 3), (5, 2, 2, 3)],
        "seq bigint, member_id bigint, event_id bigint, session_id bigint",
    )
    admission = integrity.insert_unique(t.attendance, rows, ["member_id", "event_id", "session_id"])
    assert sorted(r["seq"] for r in admission.admitted.collect()) == [1, 2, 4]
    assert {r["seq"]: r["reason"] for r in admission.refused.collect()} == {3: "key_in_table", 5: "key_repeated_in_batch"}


def test_lookup_rows_gives_one_row_per_known_key(spark, t):
    keys = spark.createDataFrame([(1,), (1,), (99,), (None,)], "member_id bigint")
    assert sorted(r["id"] for r in lookups.lookup_rows(t.members, keys).collect()) == [1]


def test_positions_are_the_same_when_the_counts_are_too_many_to_broadcast(spark):
    # Made-up rows; a threshold of -1 forces the shuffled join of the per-partition counts.
    rows = [(i, i % 40, f"n{i % 9}") for i in range(2000)]
    df = spark.createDataFrame(rows, "id bigint, g bigint, name string").repartition(5)
    order = [F.col("name").asc(), F.col("id").asc()]
    broadcast = sorted(map(tuple, numbering.with_position(df, order, partition_by=["g"], total="n").collect()))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = numbering.with_position(df, order, partition_by=["g"], total="n")
        assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, shuffled.collect())) == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_the_first_id_of_an_empty_table_follows_its_high_water(spark, t):
    empty = t.with_tables(org_events=t.org_events.limit(0))
    rows = spark.createDataFrame([(1, "First")], "seq bigint, name string")
    following = {r["table_name"]: r["next_id"] for r in sync.id_high_water(empty).collect()}
    assert [r["id"] for r in changes.add_events(empty, rows).rows.collect()] == [following["org_events"]] == [2]


def test_ids_with_a_line_break_are_refused(spark, t):
    # Made-up check-ins.
    marks = spark.createDataFrame([(1, 1, "1\n", ""), (2, 1, "1", "1\n")], "seq bigint, event_id bigint, member_id string, session_id string")
    assert {r["seq"]: r["reason"] for r in changes.check_marks(t, marks).collect()} == {1: "bad_member_id", 2: "unknown_session"}


def test_positions_of_groups_of_known_sizes(spark, monkeypatch):
    rows = [(g, f"n{i % 7}", i) for i, g in enumerate(["a"] * 40 + ["b"] * 3 + [None] * 20 + ["c"])]
    df = spark.createDataFrame(rows, "g string, name string, id long").repartition(5)
    order = [F.col("name").desc(), F.col("id").asc()]
    expected = sorted(map(repr, numbering.with_position(df, order, ["g"], total="n").collect()))
    sizes = df.groupBy("g").count()
    for most in (100, 10):  # all groups fit a task; two are too large
        monkeypatch.setattr(numbering, "GROUP_ROWS", most)
        assert sorted(map(repr, numbering.with_position(df, order, ["g"], total="n", sizes=sizes).collect())) == expected

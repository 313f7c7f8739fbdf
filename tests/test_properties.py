"""Properties over generated snapshots: upsert is idempotent, deletes leave no orphans,
counts add up, and numbering does not depend on input partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollcall.functions.numbering import with_position
from rollcall.operators import changes, integrity, reports, sync
from tests.tiny import frame, tiny_tables

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

attendance_rows = st.lists(
    st.tuples(st.integers(1, 6), st.integers(1, 4), st.one_of(st.none(), st.integers(1, 4))),
    min_size=1, max_size=40,
)


def _with_attendance(spark, rows):
    t = tiny_tables(spark)
    att = [
        {"id": i, "member_id": m, "event_id": e, "session_id": s, "status": "Present"}
        for i, (m, e, s) in enumerate(rows, start=1)
    ]
    return t.with_tables(attendance=frame(spark, "attendance", att))


@SETTINGS
@given(rows=attendance_rows)
def test_member_and_event_counts_sum_to_the_attendance_total(spark, rows):
    t = _with_attendance(spark, rows)
    members = reports.member_activity(t.attendance).agg(F.sum("attendance_count")).first()[0]
    events = reports.event_activity(t.attendance).agg(F.sum("total_records")).first()[0]
    assert members == events == len(rows)


@SETTINGS
@given(rows=attendance_rows, gone=st.sets(st.integers(1, 4), max_size=3))
def test_cascading_delete_leaves_no_new_orphans(spark, rows, gone):
    t = _with_attendance(spark, rows)
    before = {(r["table_name"], r["row_id"]) for r in integrity.check_references(t).collect()}
    ids = spark.createDataFrame([(i,) for i in sorted(gone)], "id bigint")
    after_tables = changes.delete_events(t, ids).tables
    after = {(r["table_name"], r["row_id"]) for r in integrity.check_references(after_tables).collect()}
    assert after <= before
    left = {r["event_id"] for r in after_tables.attendance.collect()}
    assert not left & gone


@SETTINGS
@given(ids=st.lists(st.integers(1, 8), min_size=1, max_size=6, unique=True), city=st.sampled_from([None, "", "Eastport"]))
def test_upsert_is_idempotent(spark, ids, city):
    t = tiny_tables(spark)
    source = spark.createDataFrame([(i, f"name {i}", city) for i in ids], "id bigint, full_name_en string, city string")
    once = sync.upsert_by_id(t.members, source)
    twice = sync.upsert_by_id(once, source)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    assert once.count() == len({1, 2, 3, 4} | set(ids))


@SETTINGS
@given(values=st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["a", "b", "", None])), min_size=1, max_size=60),
       parts=st.integers(1, 6))
def test_positions_ignore_input_partitioning(spark, values, parts):
    rows = [(i, g, v) for i, (g, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "id bigint, g bigint, v string")
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    one = with_position(df.repartition(1), order, partition_by=["g"]).collect()
    many = with_position(df.repartition(parts), order, partition_by=["g"]).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))

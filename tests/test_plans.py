"""Plan checks: no row-at-a-time Python, bounded top-k, pruned scans and no table-wide window."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rollcall.functions import joins
from rollcall.functions.joins import join_counted, join_parent
from rollcall.operators import changes, integrity, reports
from rollcall.schema import SCHEMAS
from rollcall.sources import tables, updates
from rollcall.sources.tables import load_tables
from tests.tiny import tiny_tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_use_no_python_evaluation(spark, sf01):
    t = load_tables(spark, sf01)
    for df in [reports.event_attendees(t), reports.active_members(t, "a"), reports.attendance_log(t, "x")]:
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_is_a_bounded_sort(spark, sf01):
    t = load_tables(spark, sf01)
    assert "TakeOrderedAndProject" in plan_of(reports.top_members(t))


def test_scans_read_only_needed_columns(spark, sf01):
    t = load_tables(spark, sf01)
    plan = plan_of(reports.event_activity(t.attendance))
    assert "ReadSchema: struct<member_id:bigint,event_id:bigint>" in plan


def test_positions_need_no_window_over_whole_table(spark, sf01):
    t = load_tables(spark, sf01)
    plan = plan_of(reports.attendance_log(t))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # The only windows run over the per-partition counts, one row per partition.
    assert windows and all("__part" in line for line in windows)
    assert "HashAggregate(keys=[__part" in plan


def scans_of(df, table: str) -> int:
    plan = df._jdf.queryExecution().optimizedPlan()
    return sum(f"/{table}" in file for file in [
        str(leaf.toString()) + str(leaf.relation().location().rootPaths()) for leaf in leaves(plan) if "Relation" in leaf.toString()])


def leaves(plan) -> list:
    found = plan.collectLeaves()
    return [found.apply(i) for i in range(found.size())]


def test_attendance_is_read_few_times(spark, sf01):
    t = load_tables(spark, sf01)
    assert 1 <= scans_of(integrity.quarantine(t), "attendance") <= 3
    assert 1 <= scans_of(integrity.integrity_audit(t), "attendance") <= 3


def test_rows_without_a_session_are_spread(spark, sf01):
    t = load_tables(spark, sf01)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        sessions = t.event_sessions.select(F.col("id").alias("session_id"), "name")
        rows = join_parent(t.attendance.select("id", "session_id"), sessions, "session_id", "id", "left")
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == t.attendance.count()
        assert max(sizes) <= 4 * sum(sizes) / 64
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_a_popular_key_is_not_shuffled(spark):
    rows = spark.range(20_000).selectExpr("id", "if(id < 9000, 0, id div 4) as key")
    parents = rows.groupBy("key").count().selectExpr("key", "key * 2 as twice", "count as n")
    found = join_counted(rows, parents, "key", "n")
    assert found.columns == ["key", "id", "twice"]
    assert found.where("twice = key * 2").count() == found.select("id").distinct().count() == 20_000
    sizes = [r["count"] for r in found.where("key = 0").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 9000 and max(sizes) < 9000


def test_key_checks_get_more_tasks_with_more_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 2)
    attendance = tiny_tables(spark).attendance
    found = integrity.duplicate_keys(attendance, ["member_id", "event_id", "session_id"])
    assert found.rdd.getNumPartitions() == attendance.count() // 2 + 1


def test_rows_stay_in_place_when_broken_references_are_few(spark):
    broken = integrity.broken_references(tiny_tables(spark), "attendance")
    assert "hashpartitioning" not in broken._jdf.queryExecution().executedPlan().toString()


def test_sorted_tables_get_more_tasks_with_more_bytes(spark, sf01, scratch, monkeypatch):
    monkeypatch.setattr(tables, "SORTED_BYTES", 10_000)
    output = os.path.join(scratch, "many-tasks")
    tables.save_snapshot(tables.load_tables(spark, sf01), output, read_from=sf01)
    files = [name for name in os.listdir(f"{output}/attendance.parquet") if name.endswith(".parquet")]
    assert len(files) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_audit_counts_keys_in_more_tasks_with_more_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 2)
    t = tiny_tables(spark)
    plan = plan_of(integrity.integrity_audit(t))
    assert f", {t.attendance.count() // 2 + 1}), REPARTITION_BY_NUM" in plan


def test_a_table_stays_in_place_however_many_rows_are_removed(spark, scratch, monkeypatch):
    location = os.path.join(scratch, "many-removed")
    ids = [None, -40_000, -32_768, -1, 0, 1, 7, 8, 9, 32_768, 32_769, 65_536, 65_537, 5_000_000_000]
    rows = spark.createDataFrame([(i, "first") for i in ids], "id long, name string")
    rows.write.parquet(f"{location}/org_events.parquet")
    past, first = updates.history(spark, location), ids[1::2]
    changed = rows.where("id in (1, 8)").withColumn("name", F.lit("second"))
    gone = rows.where(F.col("id").isin(first))
    past = updates.write_update(spark, location, past, "edits", {"org_events": changed}, {"org_events": gone.union(changed)})
    past = updates.write_update(spark, location, past, "deletes", {}, {"org_events": rows.where("id = 8")})
    want = sorted([(str(i), "first") for i in ids if i not in first and i != 8] + [("1", "second")])

    def found():
        table = updates.with_updates(spark, past, "org_events", SCHEMAS["org_events"])
        return table, sorted((str(r.id), r.name) for r in table.collect())

    assert found()[1] == want
    monkeypatch.setattr(updates, "SMALL_BYTES", 0)
    table, left = found()
    assert left == want
    assert "hashpartitioning(id" not in plan_of(table) and "bitmap_construct_agg" in plan_of(table)
    monkeypatch.setattr(updates, "BITMAPS", 1)
    table, left = found()
    assert left == want and "bitmap_construct_agg" not in plan_of(table)


def test_added_and_ignored_marks_are_told_apart_once(spark):
    t = tiny_tables(spark)
    marks = t.attendance.selectExpr("id as seq", "event_id", "string(member_id) as member_id", "string(session_id) as session_id")
    change = changes.record_attendance(t, marks)
    assert change.ignored.count() > 0
    assert "Join" not in plan_of(change.ignored)

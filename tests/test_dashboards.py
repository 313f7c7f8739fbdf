"""Report sets written together: every part is written from one snapshot and read back whole."""

from __future__ import annotations

import os

from rollcall.operators import reports
from rollcall.plans import dashboards
from rollcall.sources.tables import load_tables, table_path


def test_dashboard_snapshot_writes_all_three_parts(spark, sf01, scratch):
    output = os.path.join(scratch, "dashboard")
    counts = dashboards.dashboard_snapshot(spark, sf01, output)
    t = load_tables(spark, sf01)
    assert tuple(counts.first()) == tuple(reports.dashboard_counts(t).first())
    top = spark.read.parquet(table_path(output, "top_members"))
    assert sorted(map(tuple, top.collect())) == sorted(map(tuple, reports.top_members(t, 12).collect()))
    overview = spark.read.parquet(table_path(output, "event_overview"))
    assert overview.count() == t.org_events.count()


def test_reports_refresh_writes_every_report(spark, sf01, scratch):
    output = os.path.join(scratch, "refresh")
    written = {r["report_name"]: r["row_count"] for r in dashboards.reports_refresh(spark, sf01, output).collect()}
    t = load_tables(spark, sf01)
    expected = {name: df.count() for name, df in dashboards.all_reports(t).items()}
    assert written == expected
    assert set(os.listdir(output)) >= {f"{name}.parquet" for name in expected}


def test_reports_share_one_reading_of_attendance(spark, sf01, scratch):
    t = load_tables(spark, sf01)
    expected = {name: sorted(map(repr, df.collect())) for name, df in dashboards.all_reports(t).items()}
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    output = os.path.join(scratch, "shared")
    watched = t.with_tables(attendance=t.attendance.mapInArrow(counted, t.attendance.schema))
    assert set(dashboards.write_reports(watched, output)) == set(expected)
    assert read.value == t.attendance.count()
    for name, rows in expected.items():
        assert sorted(map(repr, spark.read.parquet(table_path(output, name)).collect())) == rows, name


def test_counts_by_member_leave_shared_attendance_in_place(spark, sf01, monkeypatch):
    def moved(shared):
        plan = reports.member_event_rows(shared.attendance.filter("id > 0"))._jdf.queryExecution().executedPlan().toString()
        return "Exchange" in plan[:plan.index("InMemoryRelation")]

    with dashboards.shared_results(load_tables(spark, sf01)) as shared:
        assert not moved(shared)
    monkeypatch.setattr(dashboards, "GROUP_ROWS", 5)  # now some members have too many rows for one task
    with dashboards.shared_results(load_tables(spark, sf01)) as shared:
        assert moved(shared)
        assert shared.attendance.count() == load_tables(spark, sf01).attendance.count()

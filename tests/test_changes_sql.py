"""Batch change jobs against their check SQL, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from rollcall.operators.changes import delete_members
from rollcall.plans import changes, sql_text, surveys
from rollcall.plans.deliveries import store_change
from rollcall.sources.tables import load_tables, read_batch
from rollcall.sources.updates import history, update_rows
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_record_attendance_marks_matches_sql(spark, request, scratch, folder):
    location = request.getfixturevalue(folder)
    out = changes.record_attendance_marks(spark, location)
    assert_same(out, location, sql_text("record_attendance_marks"))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_apply_member_changes_matches_sql(spark, request, scratch, folder):
    location = request.getfixturevalue(folder)
    out = changes.apply_member_changes(spark, location, os.path.join(scratch, f"members-out-{folder}"))
    assert_same(out, location, sql_text("apply_member_changes"))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_replace_member_attendance_matches_sql(spark, request, scratch, folder):
    location = request.getfixturevalue(folder)
    out = changes.replace_member_attendance(spark, location, os.path.join(scratch, f"replaced-out-{folder}"))
    assert_same(out, location, sql_text("replace_member_attendance"))


@pytest.mark.parametrize("name", ["add_members", "edit_members"])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_member_forms_match_sql(spark, request, name, folder):
    location = request.getfixturevalue(folder)
    assert_same(getattr(changes, name)(spark, location), location, sql_text(name))


JOBS = {
    "attendance": (changes.record_attendance_marks, "marks", "attendance_marks", "seq", "rejected_marks"),
    "members": (changes.add_members, "posts", "member_changes", "seq", None),  # no post of these tables is refused
    "surveys": (surveys.ingest_survey_submissions, "submissions", "form_submissions", "submission_id", "rejected_submissions"),
}


def writable_copy(folder: str, copy: str) -> str:
    """A copy that can be written to, whatever the rights of the folder."""
    os.makedirs(copy)
    for name in os.listdir(folder):
        shutil.copyfile(os.path.join(folder, name), os.path.join(copy, name))
    return copy


@pytest.mark.parametrize("table", sorted(JOBS))
def test_overlapping_deliveries_store_each_row_once(spark, sf01, scratch, table):
    job, argument, batch, key, rejected = JOBS[table]
    live = writable_copy(sf01, os.path.join(scratch, f"live-{table}"))
    before = load_tables(spark, live).get(table)
    old, stored = before.count(), before.inputFiles()
    rows = read_batch(spark, live, batch)
    rows = rows.where("action = 'insert'") if batch == "member_changes" else rows
    half = rows.where(F.col(key) <= rows.agg(F.avg(key)).first()[0])
    n = job(spark, sf01, **{argument: rows}).count()

    def refused():
        return history_rows(spark, live, rejected) if rejected else 1

    some = job(spark, live, into=live, **{argument: half})
    assert 0 < some.count() < n
    found = job(spark, live, into=live, **{argument: rows})
    now = load_tables(spark, live).get(table)
    assert found.count() == n == found.select(key).distinct().count()
    assert now.count() == old + n == now.select("id").distinct().count()
    assert set(stored) < set(now.inputFiles())
    first, ids = refused(), {tuple(r) for r in found.select(key, "id").collect()}
    assert {tuple(r) for r in some.select(key, "id").collect()} < ids
    assert {tuple(r) for r in job(spark, live, into=live).select(key, "id").collect()} == ids
    assert load_tables(spark, live).get(table).count() == old + n
    assert refused() == first > 0


def history_rows(spark, location, name):
    return update_rows(spark, history(spark, location), name).count()


def test_deleting_few_rows_writes_few_rows(spark, sf01, scratch):
    live = writable_copy(sf01, os.path.join(scratch, "live-deletes"))
    before = {name: load_tables(spark, live).get(name).count() for name in ("members", "attendance")}
    ids = load_tables(spark, live).members.orderBy("id").limit(10).select("id")
    gone = load_tables(spark, live).attendance.join(ids.withColumnRenamed("id", "member_id"), "member_id", "left_semi").count()
    store_change(spark, live, live, "deleted_members", lambda t: delete_members(t, ids))
    after = load_tables(spark, live)
    assert after.members.count() == before["members"] - 10 and after.attendance.count() == before["attendance"] - gone
    past = history(spark, live)
    written = spark.read.parquet(*past.removed("members"), *past.removed("attendance")).count()
    assert written == 10 + gone and past.added("members") == []

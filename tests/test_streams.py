"""Streaming jobs equal their batch jobs, including across a stop and restart.

The test lands a batch in two parts: the second part repeats some rows of the first and
holds rows that are earlier in seq order than rows already processed.
"""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollcall.operators import changes, surveys
from rollcall.plans import streams
from rollcall.sources.tables import load_tables, read_batch
from rollcall.streaming import jobs


def _landing(data: str, scratch: str, name: str, key: str, label: str, in_order: bool = False) -> tuple[str, str]:
    """A snapshot copy whose batch ``name`` is a landing folder, with its first part landed.

    Returns (snapshot folder, path of the second part to land later).
    """
    folder = os.path.join(scratch, label)
    os.makedirs(os.path.join(folder, f"{name}.parquet"))
    for entry in os.listdir(data):
        if entry != f"{name}.parquet":
            os.symlink(os.path.join(data, entry), os.path.join(folder, entry))
    table = pq.read_table(os.path.join(data, f"{name}.parquet")).sort_by(key)
    rows = table.num_rows
    # First part: every other row of the first two thirds. Second part: the rest, plus a
    # repeat of the first part's first hundred rows.
    first_idx = list(range(rows // 2)) if in_order else [i for i in range(rows * 2 // 3) if i % 2 == 0]
    first_set = set(first_idx)
    second_idx = [i for i in range(rows) if i not in first_set] + first_idx[:100]
    pq.write_table(table.take(first_idx), os.path.join(folder, f"{name}.parquet", "part-1.parquet"))
    later = os.path.join(scratch, f"{label}-part-2.parquet")
    pq.write_table(table.take(second_idx), later)
    return folder, later


def _land(later: str, folder: str, name: str) -> None:
    shutil.copy(later, os.path.join(folder, f"{name}.parquet", "part-2.parquet"))


def _restart_live(spark, data, scratch, source, run):
    folder, later = _landing(data, scratch, "attendance_marks", "seq", f"landing-live-{source}")
    jobs.start_live_counts(spark, folder, run).awaitTermination()
    _land(later, folder, "attendance_marks")
    jobs.start_live_counts(spark, folder, run).awaitTermination()


@pytest.mark.parametrize("source", ["sf01", "odd"])
def test_attendance_marks_stream_survives_restart(spark, request, scratch, source):
    data = request.getfixturevalue(source)
    folder, later = _landing(data, scratch, "attendance_marks", "seq", f"landing-marks-{source}")
    run = jobs.StreamRun(os.path.join(scratch, f"marks-run-{source}"))
    jobs.start_attendance_marks(spark, folder, run).awaitTermination()
    _land(later, folder, "attendance_marks")
    jobs.start_attendance_marks(spark, folder, run).awaitTermination()

    batch = changes.record_attendance(load_tables(spark, data), read_batch(spark, data, "attendance_marks"))
    cols = ["seq", "member_id", "event_id", "session_id"]
    got = sorted(tuple(r) for r in jobs.added_marks(spark, run).select(*cols).collect())
    want = sorted(tuple(r) for r in batch.rows.select(*cols).collect())
    assert got == want
    got_rejects = sorted(tuple(r) for r in jobs.rejected_marks(spark, run).collect())
    want_rejects = sorted(tuple(r) for r in batch.rejects.collect())
    assert got_rejects == want_rejects
    table = load_tables(spark, run.output).attendance
    assert table.count() == load_tables(spark, data).attendance.count() + len(want)
    ids = [r["id"] for r in jobs.added_marks(spark, run).collect()]
    assert table.where(F.col("id").isin(ids)).count() == len(want)
    assert len(ids) == len(set(ids))
    assert min(ids) > load_tables(spark, data).attendance.agg(F.max("id")).first()[0]

    live = jobs.StreamRun(os.path.join(scratch, f"live-run-{source}"))
    _restart_live(spark, data, scratch, source, live)
    counts = {r["event_id"]: tuple(r)[1:] for r in jobs.live_event_counts(spark, live).collect()}
    want_counts = {
        r["event_id"]: tuple(r)[1:]
        for r in batch.rows.groupBy("event_id").agg(
            F.count("*"), F.count_distinct("member_id"), F.count(F.when(F.col("session_id").isNull(), 1))
        ).collect()
    }
    assert counts == want_counts


@pytest.mark.parametrize("source", ["sf01", "odd"])
def test_survey_submissions_stream_survives_restart(spark, request, scratch, source):
    data = request.getfixturevalue(source)
    folder, later = _landing(data, scratch, "form_submissions", "submission_id", f"landing-subs-{source}")
    run = jobs.StreamRun(os.path.join(scratch, f"subs-run-{source}"))
    jobs.start_survey_submissions(spark, folder, run).awaitTermination()
    _land(later, folder, "form_submissions")
    jobs.start_survey_submissions(spark, folder, run).awaitTermination()

    batch = surveys.ingest_survey_submissions(
        load_tables(spark, data), read_batch(spark, data, "form_submissions"), read_batch(spark, data, "form_answers")
    )
    got = sorted(tuple(r) for r in jobs.stored_responses(spark, run).drop("id").collect())
    want = sorted(tuple(r) for r in batch.responses.drop("id").collect())
    assert got == want
    assert load_tables(spark, run.output).surveys.count() == load_tables(spark, data).surveys.count() + len(want)
    assert sorted(r[0] for r in jobs.rejected_submissions(spark, run).select("submission_id").collect()) == sorted(
        r[0] for r in batch.rejects.select("submission_id").collect()
    )


@pytest.mark.parametrize("in_order", [False, True])
@pytest.mark.parametrize("source", ["sf01", "odd"])
def test_member_changes_stream_survives_restart(spark, request, scratch, source, in_order):
    data = request.getfixturevalue(source)
    label = f"{source}-{'ordered' if in_order else 'shuffled'}"
    folder, later = _landing(data, scratch, "member_changes", "seq", f"landing-members-{label}", in_order)
    run = jobs.StreamRun(os.path.join(scratch, f"members-run-{label}"))
    jobs.start_member_changes(spark, folder, run).awaitTermination()
    first = {r["insert_seq"]: r["id"] for r in jobs.current_members(spark, run).filter("insert_seq is not null").collect()}
    _land(later, folder, "member_changes")
    jobs.start_member_changes(spark, folder, run).awaitTermination()
    now = jobs.current_members(spark, run).filter("insert_seq is not null").select("insert_seq", "id").collect()
    given = {r["insert_seq"]: r["id"] for r in now}
    assert len(given) > len(first) > 0 and len(set(given.values())) == len(given)
    # An id once written stays with its person, also when earlier inserts arrive later.
    assert all(given.get(seq, member_id) == member_id for seq, member_id in first.items())

    batch = changes.apply_member_changes(load_tables(spark, data), read_batch(spark, data, "member_changes"))
    renamed = {r["member_id"]: given.get(r["insert_seq"]) for r in batch.inserted.collect()}
    got = sorted((tuple(r) for r in jobs.current_members(spark, run).drop("insert_seq").collect()), key=repr)
    want = sorted(((renamed.get(r[0], r[0]), *r[1:]) for r in map(tuple, batch.rows.collect())), key=repr)
    assert got == want
    cols = ["member_id", "event_id", "session_id", "status"]
    got_att = sorted((tuple(r) for r in load_tables(spark, run.output).attendance.select(*cols).collect()), key=repr)
    want_att = sorted(
        ((renamed.get(r[0], r[0]), *r[1:]) for r in map(tuple, batch.tables.attendance.select(*cols).collect())), key=repr)
    assert got_att == want_att
    rejected = {r["seq"] for r in jobs.rejected_changes(spark, run).collect()}
    assert rejected == {r["seq"] for r in batch.rejects.collect()}
    row_ids = [r["id"] for r in load_tables(spark, run.output).attendance.select("id").collect()]
    assert len(row_ids) == len(set(row_ids))


def test_stream_jobs_run_on_a_plain_snapshot(spark, sf01, scratch):
    out = streams.attendance_marks_stream(spark, sf01, os.path.join(scratch, "plain-marks"))
    assert out.columns == ["seq", "member_id", "event_id", "session_id", "status"]
    assert out.count() > 0

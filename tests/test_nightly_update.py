"""The nightly update: three batches applied in order and published as one snapshot."""

from __future__ import annotations

import os

from rollcall.operators import changes, surveys
from rollcall.plans import snapshots
from rollcall.schema import SCHEMAS
from rollcall.sources.tables import load_tables, read_batch


def test_batches_meet_the_tables_that_the_one_before_left(spark, sf01, scratch):
    output, before = os.path.join(scratch, "night"), sorted(os.listdir(sf01))
    found = {r.table_name: tuple(r)[1:] for r in snapshots.nightly_update(spark, sf01, output).collect()}
    batch = {name: read_batch(spark, sf01, name) for name in ("member_changes", "attendance_marks", "form_submissions", "form_answers")}
    t = load_tables(spark, sf01)
    members = changes.apply_member_changes(t, batch["member_changes"])
    marks = changes.record_attendance(members.tables, batch["attendance_marks"])
    responses = surveys.ingest_survey_submissions(marks.tables, batch["form_submissions"], batch["form_answers"])
    refused = {"members": members.rejects.count(), "attendance": marks.rejects.count(), "surveys": responses.rejects.count()}
    assert found == {name: (t.get(name).count(), responses.tables.get(name).count(), refused.get(name, 0)) for name in SCHEMAS}
    new = batch["form_submissions"].select("submission_id").distinct().count() - refused["surveys"]
    assert found["surveys"][1] == found["surveys"][0] + new
    assert refused["attendance"] > changes.record_attendance(t, batch["attendance_marks"]).rejects.count()
    assert sorted(os.listdir(sf01)) == before
    for table, report in (("members", "changes"), ("attendance", "marks"), ("surveys", "submissions")):
        written = spark.read.parquet(f"{output}/rejected_{report}.parquet")
        assert "reason" in written.columns and written.count() == refused[table]
    after = load_tables(spark, output)
    assert after.attendance.select("id").distinct().count() == after.attendance.count()

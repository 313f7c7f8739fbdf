"""Snapshot and integrity jobs against their check SQL, on sf0.01 and the odd tables."""

from __future__ import annotations

import os

import pytest

from rollcall.plans import snapshots, sql_text
from tests.oracle import assert_same

READ_ONLY = [
    "load_tables", "id_high_water", "nightly_integrity_audit", "mismatched_session_events",
    "repeated_full_event_rows",
]


@pytest.mark.parametrize("name", READ_ONLY)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_snapshot_job_matches_sql(spark, request, name, folder):
    location = request.getfixturevalue(folder)
    assert_same(getattr(snapshots, name)(spark, location), location, sql_text(name))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_save_snapshot_writes_a_new_folder(spark, request, scratch, folder):
    location = request.getfixturevalue(folder)
    output = os.path.join(scratch, f"saved-{folder}")
    before = sorted(os.listdir(location))
    assert_same(snapshots.save_snapshot(spark, location, output), location, sql_text("save_snapshot"))
    assert sorted(os.listdir(location)) == before
    with pytest.raises(Exception):
        snapshots.save_snapshot(spark, location, output)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_validated_snapshot_quarantines_and_cleans(spark, request, scratch, folder):
    location = request.getfixturevalue(folder)
    output = os.path.join(scratch, f"validated-{folder}")
    violations = snapshots.load_validated_snapshot(spark, location, output)
    assert_same(violations, location, sql_text("load_validated_snapshot"))
    clean = snapshots.clean_tables(spark, output)
    bad = {(r.table_name, r.row_id) for r in violations.collect()}
    for name in clean.names():
        ids = {r.id for r in clean.get(name).select("id").collect()}
        assert not {i for (tn, i) in bad if tn == name} & ids

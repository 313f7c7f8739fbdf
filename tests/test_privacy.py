"""Anonymous copies: tokens by the standard library's HMAC, and the same integrity counts."""

from __future__ import annotations

import hashlib
import hmac
import os

import pytest

from rollcall.operators import integrity, privacy
from rollcall.plans import snapshots
from rollcall.sources.tables import load_tables


def test_token_is_the_hmac_of_the_text(spark):
    values = ["Sam", "sam", " Sam", "\u0633\u0627\u0645", "x" * 5000, "", None]
    key = hashlib.sha256(b"key").digest()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, name string")
    got = [r["name"] for r in df.select("i", privacy.token("name", key)).orderBy("i").collect()]
    assert got == [hmac.new(key, v.encode(), hashlib.sha256).hexdigest() if v else v for v in values]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_copy_keeps_counts_and_links(spark, request, scratch, folder):
    location, output = request.getfixturevalue(folder), os.path.join(scratch, f"anonymous-{folder}")
    members = snapshots.anonymous_snapshot(spark, location, "made up for the test", output)
    t, copy = load_tables(spark, location), load_tables(spark, output)
    assert sorted(map(tuple, integrity.integrity_audit(copy).collect())) == sorted(map(tuple, integrity.integrity_audit(t).collect()))
    seen = set()
    for table, columns in privacy.PERSONAL.items():
        kept = [c for c in t.get(table).columns if c not in columns]
        assert copy.get(table).select(kept).exceptAll(t.get(table).select(kept)).isEmpty()
        for c in columns:
            filled = f"{c} != ''"
            tokens = {r[0] for r in copy.get(table).where(filled).select(c).distinct().collect()}
            assert len(tokens) == t.get(table).where(filled).select(c).distinct().count()
            assert not tokens & seen
            seen |= tokens
    assert members.count() == t.members.count()


def test_an_empty_secret_is_refused(spark, sf01):
    with pytest.raises(ValueError):
        privacy.anonymous(load_tables(spark, sf01), "")

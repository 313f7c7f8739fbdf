"""The keyword search agrees with a brute-force LIKE matcher on generated texts."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rollcall.functions.text import keyword_filter

ALPHABET = "aAbBzZ%_\\' éÉا\t"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def like_contains(value: str | None, q: str) -> bool:
    """``value LIKE '%q%'`` with % and _ as wildcards, no escape and only A-Z folded."""
    if value is None:
        return False
    pattern = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in q.translate(FOLD))
    return re.search(pattern, value.translate(FOLD), re.DOTALL) is not None


texts = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=6))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.tuples(texts, texts), min_size=1, max_size=12), q=st.text(alphabet=ALPHABET, max_size=4))
def test_keyword_search_matches_brute_force(spark, values, q):
    rows = [(i, a, b) for i, (a, b) in enumerate(values)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    got = {r["id"] for r in keyword_filter(df, q, ["a", "b"]).collect()}
    text = q.strip()
    want = {i for i, a, b in rows if not text or like_contains(a, text) or like_contains(b, text)}
    assert got == want

"""Quality measurements against a plain count of each text, and policies over a stored ledger."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.quality import BASE, PROSE, Policy, ablations, ledger, measure, passes

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text: str | None) -> dict[str, int]:
    text = text or ""
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    seen: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {i + k for places in seen.values() if len(places) > 1 for i in places for k in range(8)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


ODD = [None, "", " ", "\n\n", "a", "l 1\nl 1\n \nl 1", "x " * 40, "ä€😀 $%& é\x0b\x1f|", "a b\na b", "a b\n"]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text("ab \n$é😀", max_size=80)), max_size=6))
def test_measurements_equal_plain_counts(texts):
    texts = texts + ODD
    got = measure(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        want = plain(text)
        assert {k: int(got[k][i]) for k in want} == want, text


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.sampled_from("ab"), max_size=12).map(" ".join), min_size=2, max_size=5))
def test_a_text_measures_the_same_beside_any_other(texts):
    together = measure(pa.array(texts))
    for i, text in enumerate(texts):
        alone = measure(pa.array([text]))
        assert {k: v[i] for k, v in together.items()} == {k: v[0] for k, v in alone.items()}
        assert alone["n_repeat_words"][0] == plain(text)["n_repeat_words"]


def test_policies_and_ablations_read_the_ledger(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(1, good, 7), (1, good, 7), (2, "too short", 7), (3, None, 7), (4, "again and " * 40, 7), (5, "$$$ ### " * 3, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ledger int")
    found = ledger(docs)
    assert found.columns == ["doc_id", "text", "ledger"]
    kept = found.where(passes(PROSE, found["ledger.failures"])).select("doc_id").collect()
    assert [r.doc_id for r in kept] == [1, 1]
    base = found.where(passes(BASE, found["ledger.failures"])).count()
    assert base == 2
    costs = {(r.policy, r.rule): (r.n_failing, r.n_rejected_alone)
             for r in ablations(found, [BASE, Policy("short", ("few_words",))]).collect()}
    assert costs[("base", "few_words")] == (3, 3)
    assert costs[("base", "repeated_windows")] == (1, 1)
    assert costs[("short", "few_words")] == (3, 3)


def test_an_empty_table_gives_an_empty_ledger(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ledger(docs).count() == 0

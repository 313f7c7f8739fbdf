"""Removal of repeated strings against a table of every window of every text."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np

from rollcall.llm import repeats
from rollcall.llm.repeats import without_repeats


def plain(texts: list[str | None], length: int) -> list[tuple]:
    data = [(text or "").encode() for text in texts]
    windows = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        removed = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if windows[d[i:i + length]] > 1:
                removed[i:i + length] = True
        kept = bytes(b for b, r in zip(d, removed) if not r)
        spans = int((removed[:-1] & ~np.concatenate([[False], removed[:-2]])).sum()) if len(d) else 0
        out.append((len(d), int(removed.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return out


def corpus(seed: int) -> list[str | None]:
    rng = np.random.default_rng(seed)

    def prose(n):
        return "".join(rng.choice(list("abcdefgh é\n"), n))

    shared = [prose(n) for n in (39, 40, 41, 60, 300)]
    texts = [None, "", "a", "x" * 200, "from " * 30, prose(40)]
    for i in range(60):
        parts = [prose(int(rng.integers(0, 150)))]
        for _ in range(int(rng.integers(0, 3))):
            passage = shared[int(rng.integers(0, 5))]
            cut = int(rng.integers(0, 10))
            parts += [passage[cut:], prose(int(rng.integers(0, 60)))]
        texts.append("".join(parts))
    return [*texts, texts[8], texts[8], texts[20]]


def check(spark, texts: list[str | None], length: int) -> None:
    docs = spark.createDataFrame(list(enumerate(texts)), "repeats int, text string").repartition(3)
    rows = {r.repeats: r.found for r in without_repeats(docs, length, into="found").collect()}
    for i, want in enumerate(plain(texts, length)):
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, rows[i].kept_sha256) == want, (i, texts[i])


def test_repeats_equal_those_of_all_windows(spark):
    check(spark, corpus(1), 40)


def test_long_texts_are_read_in_parts():
    rng = np.random.default_rng(2)
    data = rng.integers(97, 100, 5000).astype(np.uint8)
    whole = repeats.find_runs(data, np.array([0, 5000]), 40)
    starts, hashes = whole.windows(np.arange(len(whole.first)))
    assert starts.tolist() == list(range(4961))
    part = repeats.find_runs(data[1000:2039], np.array([0, 1039]), 40)
    assert part.windows(np.arange(len(part.first)))[1].tolist() == hashes[1000:2000].tolist()


def test_an_empty_table_has_no_repeats(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeats(docs).count() == 0

"""Benchmark passages in documents against a comparison at every place."""

from __future__ import annotations

import math

import numpy as np

from rollcall.llm.decontaminate import leaks


def plain(doc: str | None, item: str | None) -> bool:
    a, b = (doc or "").lower().split(), (item or "").lower().split()
    width = min(16, len(b))
    if not b:
        return False
    for shift in range(-len(b), len(a)):
        same = [0 <= shift + i < len(a) and a[shift + i] == word for i, word in enumerate(b)]
        if any(sum(same[i:i + width]) >= math.ceil(0.8 * width - 1e-9) for i in range(len(b) - width + 1)):
            return True
    return False


def test_leaks_equal_those_of_every_alignment(spark):
    rng = np.random.default_rng(5)

    def prose(n):
        return [f"w{x}" for x in rng.integers(0, 400, n)]

    items = [(i, " ".join(prose(int(n)))) for i, n in enumerate(rng.integers(8, 60, 12))]
    docs = [(100, None), (101, ""), (102, "w1 w2 w3")]
    for i in range(60):
        words = prose(int(rng.integers(20, 200)))
        if i % 2:
            passage = items[i % 12][1].split()
            for at in rng.integers(0, len(passage), rng.integers(0, len(passage) // 4 + 1)):
                passage[at] = "Replaced"
            at = int(rng.integers(0, len(words)))
            words[at:at] = passage[: int(rng.integers(len(passage) // 2, len(passage) + 1))]
        docs.append((i, " ".join(words).title()))
    docs.append(docs[6])
    items += [(90, None), (91, ""), (92, "w1 w2")]
    want = {(d, i) for d, text in docs for i, item in items if plain(text, item)}
    found = leaks(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id int, text string"),
    )
    rows = found.collect()
    assert {(r.doc_id, r.item_id) for r in rows} == want and len(rows) == len(want)
    assert len(want) > 15


def test_empty_sides_have_no_leaks(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f g h i j")], "item_id int, text string")
    assert leaks(docs, items).collect()[0].first_word == 0
    assert leaks(docs.limit(0), items).count() == 0
    assert leaks(docs, items.limit(0)).count() == 0


def test_documents_without_a_key_are_found(spark):
    passage = "a b c d e f g h i j"
    docs = spark.createDataFrame([(None, f"x {passage}"), (None, f"x y {passage}"), (None, "other words"), (4, passage)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, passage)], "item_id int, text string")
    found = leaks(docs, items).collect()
    assert sorted((str(r.doc_id), r.first_word) for r in found) == [("4", 0), ("None", 1), ("None", 2)]
    assert len({r.row for r in found}) == 3


def test_short_items_match_with_every_word_replaced_in_turn(spark):
    items = [(n, " ".join(f"i{n}w{k}" for k in range(n))) for n in range(1, 9)]
    docs = []
    for n, item in items:
        for at in range(-1, n):
            words = item.split()
            if at >= 0:
                words[at] = "replaced"
            docs += [(len(docs), " ".join(["x", "y", *words, "z", *words])), (len(docs) + 1, " ".join(words[1:]))]
    want = {(d, i) for d, text in docs for i, item in items if plain(text, item)}
    found = leaks(spark.createDataFrame(docs, "doc_id long, text string").coalesce(2),
                  spark.createDataFrame(items, "item_id int, text string").coalesce(1)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
    assert {i for _, i in want} == set(range(1, 9))

"""The classifier chain on made-up documents that were not learned from."""

from __future__ import annotations

import random

from rollcall.llm.toxicity import learn, with_scores


def test_the_chain_finds_unseen_toxic_documents(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(600):
        words = [f"word{rng.randrange(300)}" for _ in range(rng.randrange(5, 120))]
        insult, threat = rng.random() < 0.4, False
        if insult:
            words += rng.sample(["slurone", "slurtwo", "slurthree"], 2)
            threat = rng.random() < 0.5
        if threat:
            words.append("Menace!")
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(insult), int(threat)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([*labels[:400], (3, None, 1), (None, 1, 1)], "doc_id long, insult int, threat int")
    chain = learn(docs, known, ["insult", "threat"])
    assert [len(e) for e in chain.earlier] == [0, 1] and chain.earlier[1][0] > 0
    found = with_scores(docs, chain).collect()
    right = [(r.toxicity.insult > 0.5, r.toxicity.threat > 0.5) == tuple(map(bool, labels[r.doc_id][1:])) for r in found]
    assert sum(right[400:]) >= 0.97 * 200
    odd = spark.createDataFrame([(1, None, 0), (1, "", 0), (2, "x" * 5000, 0)], "doc_id long, text string, toxicity int")
    assert with_scores(odd, chain).count() == 3


def test_without_labels_of_both_kinds_there_is_no_chain(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "a b d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int")
    assert learn(docs, labels, ["toxic"]) is None
    assert learn(docs, labels.limit(0), ["toxic"]) is None

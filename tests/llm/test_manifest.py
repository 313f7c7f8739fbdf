"""Manifests against a plain tree of digests, and proofs of changed rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from rollcall.llm import manifest


def h(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*values) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(digests: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root of a list of digests, and the siblings of each leaf from the bottom to the top."""
    paths: list[list] = [[] for _ in digests]
    under = [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 16, len(digests))) for i in range(0, len(digests), 16)]
        for run in runs:
            for i in run:
                for at in under[i]:
                    paths[at].append(([digests[k] for k in run if k < i], [digests[k] for k in run if k > i]))
        digests, under = [h(*(digests[i] for i in run)) for run in runs], [[at for i in run for at in under[i]] for run in runs]
    return digests[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, None: 1}, {None: 257, "": 16, "é": 17, "z": 1, "b": 40}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    rng = random.Random(3)
    rows = [(i, source, rng.choice([None, "", "Text", "text é", "x" * 99])) for i, source in enumerate(
        rng.sample([s for s, n in sizes.items() for _ in range(n)], sum(sizes.values())))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    docs = docs.withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    made = manifest.build(docs.drop("text"), "source", "doc_id")

    trees = {s: tree([leaf(*row) for row in rows if row[1] == s]) for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))}
    root, upper = tree([subroot for subroot, _ in trees.values()])
    assert made.root == root
    wanted = {}
    for (source, (subroot, paths)), above in zip(trees.items(), upper):
        for row, path in zip((row for row in rows if row[1] == source), paths):
            wanted[row[0]] = (leaf(*row), subroot, h(*(d for before, after in path + above for d in before + after)))
    found = manifest.proofs(made).select(
        F.col("row.doc_id"), "leaf", "subroot", manifest.siblings_digest(F.col("path")).alias("proof"),
        manifest.folded(F.col("leaf"), F.col("path")).alias("root"), manifest.folded(F.lit("0" * 64), F.col("path")).alias("changed")).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.proof) for r in found} == wanted and len(found) == len(rows)
    assert all(r.root == root and r.changed != root for r in found)
    records = {r.digest: r.children for r in made.records.collect()}
    assert all(h(*children) == digest for digest, children in records.items())


def test_repeated_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a", leaf(1))] * 20 + [(None, "a", leaf(None))], "k long, s string, leaf string")
    made = manifest.build(rows, "s", "k")
    found = manifest.proofs(made)
    assert found.count() == 21 and found.where(manifest.folded(F.col("leaf"), F.col("path")) != made.root).count() == 0
    none = manifest.build(rows.limit(0), "s", "k")
    assert none.root is None and manifest.proofs(none).count() == 0

"""Near copies against plain fingerprints, every pair of them compared."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.simhash import fingerprints, first_of_each, near_copies


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(text: str | None, shingle: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    if not words:
        return 0
    runs = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text("aB \n€", max_size=90)), max_size=6))
def test_fingerprints_equal_plain_ones(texts):
    texts = [*texts, None, "", "one", "A b  c\td", "many words " * 700, "x" * 100, "😀 " * 9]
    assert fingerprints(pa.array(texts, pa.string()), 4).tolist() == [plain(t) for t in texts]


def plain_components(prints: list[tuple[int, int]], radius: int) -> dict[int, int]:
    group = {key: key for key, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= radius and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def corpus(seed: int) -> list[tuple[int, str | None]]:
    rng = np.random.default_rng(seed)
    texts: list[str | None] = [None, "", " ", "short"]
    for _ in range(12):
        words = [f"w{n}" for n in rng.integers(0, 5000, 300)]
        for _ in range(6):
            copy = list(words)
            for at in rng.integers(0, 300, rng.integers(0, 6)):
                copy[at] = "edited"
            texts.append(" ".join(copy))
    return [(int(key), text) for key, text in zip(rng.permutation(len(texts)) + 100, texts)]


def test_components_equal_those_of_all_pairs(spark):
    rows = corpus(3)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_copies(docs).collect()}
    assert got == plain_components([(key, plain(text)) for key, text in rows], 4)
    assert len(set(got.values())) < len(got)


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    other = " ".join(f"v{i}" for i in range(50))
    rows = [(5, text, 1), (5, text, 1), (3, text, 2), (9, other, 3), (None, other + " x y z", 4), (None, "alone", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, simhash int")
    kept = first_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.simhash for r in kept.collect() if r.simhash != 4) == [2, 3, 5]
    assert first_of_each(docs.limit(0)).count() == 0


def test_near_copies_without_a_key_go_too(spark):
    text, other = (" ".join(f"{letter}{i}" for i in range(400)) for letter in "wv")
    copies = [f"{text} {end}" for end in ("", "x", "y")]
    assert all((plain(copies[0]) ^ plain(copy)).bit_count() <= 4 for copy in copies)
    rows = [(None, copies[0], 1), (None, copies[1], 1), (None, copies[2], 1), (None, other, 2), (7, f"{other} ", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    assert sorted(r.score for r in first_of_each(docs).collect()) == [1, 3]
    assert sorted(str(r.component_id) for r in near_copies(docs).collect()) == ["7", "7", "None", "None", "None"]

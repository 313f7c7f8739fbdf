"""Vector codes against a comparison with every codebook entry."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.codes import Codebooks, learn, with_codes


def plain(books: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = ((parts[:, :, None] - books[None]) ** 2).sum(3)
    return distances.argmin(2), distances.min(2)


@settings(max_examples=100, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 20), st.sampled_from([1, 3, 1 << 26]))
def test_the_search_finds_the_nearest_entry(seed, size, largest):
    rng = np.random.default_rng(seed)
    books = rng.integers(-largest, largest + 1, (4, size, 2))
    vectors = rng.integers(-largest, largest + 1, (30, 8))
    found, distance = Codebooks(books).nearest(vectors)
    entry, wanted = plain(books, vectors.reshape(30, 4, 2))
    assert (found == entry).all() and (distance == wanted).all()


def test_codebooks_and_codes_equal_plain_ones(spark):
    rng = np.random.default_rng(5)
    rows = [(int(i), rng.normal(size=8).astype(np.float32).tolist(), int(i) % 3) for i in rng.permutation(400)]
    odd = [(-1, None, 0), (-2, [1.0, None] * 4, 0), (-3, [float("nan")] * 8, 0), (-4, [float("-inf")] * 8, None), (500, [1.0] * 7, 1), (501, [1e30] * 8, 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, code int").repartition(6)
    books = learn(vectors, parts=4, size=10)
    kept = sorted(rows) + [odd[-1]]
    parts = np.clip(np.floor(np.array([v for _, v, _ in kept]) * 256), -2**26, 2**26).astype(np.int64).reshape(-1, 4, 2)
    wanted = parts[:10].transpose(1, 0, 2).copy()
    for _ in range(2):
        entry, _ = plain(wanted, parts)
        wanted = np.array([[parts[entry[:, p] == i, p].sum(0) // max((entry[:, p] == i).sum(), 1) if (entry[:, p] == i).any() else wanted[p, i]
                            for i in range(10)] for p in range(4)])
    assert (books.entries == wanted).all()
    entry, distance = plain(wanted, parts)
    found = {r.vec_id: tuple(r.code) for r in with_codes(vectors, books).collect()}
    assert found == {row[0]: ("".join(f"{i:02x}" for i in entry[n]), distance[n].sum()) for n, row in enumerate(kept)}


def test_without_vectors_there_are_no_codebooks(spark):
    vectors = spark.createDataFrame([(1, None), (2, []), (3, [float("nan")] * 16)], "vec_id long, embedding array<float>")
    assert learn(vectors) is None and learn(vectors.limit(0)) is None
    few = learn(vectors.unionByName(spark.createDataFrame([(9, [0.5] * 16)], vectors.schema)))
    assert few.entries.shape == (16, 1, 1) and with_codes(vectors, few).count() == 0

"""Packing: every word placed once, no bin over its size, no conflict within a bin."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.packing import best_fit, measured, measured_near, pack

PIECES = st.lists(st.tuples(st.integers(0, 20), st.integers(-1, 4), st.integers(0, 9)), max_size=40)


@settings(max_examples=200, deadline=None)
@given(PIECES)
def test_each_piece_goes_to_the_tightest_compatible_bin(pieces):
    got = best_fit([p[0] for p in pieces], [p[1] for p in pieces], [p[2] for p in pieces], 20)
    bins: list[list[tuple[int, int, int]]] = []
    for piece, chosen in zip(pieces, got):
        def left(b):
            return 20 - sum(p[0] for p in bins[b])

        fits = [b for b in range(len(bins))
                if left(b) >= max(piece[0], 1) and all(p[2] != piece[2] and (p[1] != piece[1] or p[1] < 0) for p in bins[b])]
        if fits:
            assert chosen in fits and left(chosen) == min(map(left, fits))
        else:
            assert chosen == len(bins)
            bins.append([])
        bins[chosen].append(piece)


def test_documents_are_placed_whole(spark):
    rows = [(i, " ".join(["w%d" % i] * (i % 50)), "abc"[i % 3], "x") for i in range(120)]
    rows += [(500, "long " * 230, None, "x"), (501, None, "a", "x"), (502, "w7 " * 7, "b", "x"), (3, rows[3][1], "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, bin string")
    placed = pack(measured(docs, "doc_id", "source"), capacity=60).collect()
    words = defaultdict(int)
    bins = defaultdict(list)
    for r in placed:
        words[r.doc_id] += r.n_words
        bins[r.shard, r.bin].append(r)
    assert words == {**{i: i % 50 for i in range(120)}, 500: 230, 501: 0, 502: 7, 3: 6}
    source = {r[0]: r[2] for r in rows}
    for members in bins.values():
        assert sum(r.n_words for r in members) == members[0].bin_words <= 60
        named = [source[r.doc_id] for r in members if source[r.doc_id]]
        assert len(named) == len(set(named))
        assert len(members) == len({r.doc_id for r in members})
    assert pack(measured(docs.limit(0), "doc_id", "source")).count() == 0


def test_near_copies_are_kept_apart(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(1, " ".join(words), "a"), (2, " ".join([*words[:-1], "other"]), "b"), (None, " ".join(words), "c"),
            (None, "v " * 400, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = measured_near(docs, "doc_id", "source").collect()
    assert sorted(r.source for r in sizes) == ["a", "b", "c", "d"]
    assert len({r.cluster for r in sizes if r.source != "d"}) == 1 and len({r.cluster for r in sizes}) == 2
    placed = pack(measured_near(docs, "doc_id", "source"), capacity=2048).collect()
    assert len({(r.shard, r.bin) for r in placed}) == 3

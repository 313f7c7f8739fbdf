"""Finds benchmark passages in documents, also where some of their words were replaced.

Spaced seeds are hashes of a few words that skip fixed places between them, so a replaced word
spoils only the seeds that look at it. Documents and benchmark meet on seeds; then the words
around each meeting are compared place by place.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.annotate import row_key
from rollcall.llm.words import Texts, mix, slices, split, windows
from rollcall.session import cut_lineage

#: Places of the words that a seed looks at. In a stretch of 8 to 16 words, one of these seeds
#: stays whole wherever a fifth of the words is replaced.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 3, 5), (0, 1, 5, 6, 7), (0, 3, 4, 6, 7))
#: The same for items of fewer words, by their number: four fifths of up to four words are all of
#: them, and of five to seven words one may be replaced, which leaves a seed whole.
SHORT_MASKS = {
    1: ((0,),), 2: ((0, 1),), 3: ((0, 1, 2),), 4: ((0, 1, 2, 3),),
    5: ((0, 1, 2), (0, 1, 4), (0, 1, 2, 3)),
    6: ((0, 1, 2, 3), (0, 1, 4, 5)),
    7: ((0, 1, 2, 3), (0, 1, 2, 5, 6), (0, 1, 2, 3, 4)),
}
_WHOLE = 4
#: Bits of the filter that spares documents' seeds the join; its size is the same for any benchmark.
_FILTER_BITS = 24


def _seeds(texts: Texts, hashes: np.ndarray, sizes: Iterable[int]):
    """For each mask, the size of its items, which words begin a seed inside one text, and the seeds.

    ``sizes`` are those of the short items whose masks are wanted; 0 stands for all longer items.
    """
    owner = texts.owner
    for size in sizes:
        for number, mask in enumerate(SHORT_MASKS[size] if size else MASKS):
            found = windows(hashes, mask)
            at = np.flatnonzero(owner[:len(found)] == owner[mask[-1]:mask[-1] + len(found)])
            yield size, at, mix(found[at] + np.uint64(8 * size + number))


def _filter_places(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = np.uint64((1 << _FILTER_BITS) - 1)
    return (seeds & low).astype(np.int64), (seeds >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


def _benchmark(items: DataFrame, key: str, text: str) -> DataFrame:
    """(item, words, seeds): word hashes of each item and an array of (seed, place)."""

    def work(batches):
        for batch in slices(batches, text):
            texts = split(batch.column(text))
            hashes = texts.hashes()
            sizes = np.where(texts.counts < 8, texts.counts, 0)[texts.owner]
            found = [(at[sizes[at] == size], seeds[sizes[at] == size]) for size, at, seeds in _seeds(texts, hashes, [0, *SHORT_MASKS])]
            at = np.concatenate([a for a, _ in found])
            order = np.argsort(at, kind="stable")
            at, seeds = at[order], np.concatenate([s for _, s in found])[order]
            pairs = pa.StructArray.from_arrays(
                [pa.array(seeds.view(np.int64)), pa.array(at - texts.first[texts.owner[at]])], ["seed", "place"])
            yield pa.RecordBatch.from_arrays([
                batch.column(key),
                pa.ListArray.from_arrays(pa.array(texts.first, pa.int32()), pa.array(hashes.view(np.int64))),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(at, texts.first), pa.int32()), pairs),
            ], ["item", "words", "seeds"])

    kind = items.schema[key].dataType.simpleString()
    return items.select(key, text).mapInArrow(
        work, f"item {kind}, words array<long>, seeds array<struct<seed: long, place: long>>")


def _filter(seeds: DataFrame) -> np.ndarray:
    """A fixed number of bits, set where a benchmark seed falls."""
    low = F.col("seed").bitwiseAND(F.lit((1 << _FILTER_BITS) - 1))
    high = F.shiftrightunsigned("seed", 64 - _FILTER_BITS)
    places = seeds.select(F.explode(F.array(low, high)).alias("place"))
    bits = places.groupBy(F.shiftright("place", 5).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 31 as int))")).alias("bits"))
    cells = np.zeros(1 << (_FILTER_BITS - 5), np.uint32)
    for row in bits.toLocalIterator():
        cells[row.cell] = row.bits
    return cells


def _stretches(docs: DataFrame, key: str, text: str, cells: np.ndarray, pad: int, sizes: list[int]) -> DataFrame:
    """(doc, first, words, seeds): parts of documents around seeds that may be the benchmark's."""
    sent = docs.sparkSession.sparkContext.broadcast(cells)

    def passes(places: np.ndarray) -> np.ndarray:
        return (sent.value[places >> 5] >> (places & 31).astype(np.uint32)) & 1 > 0

    def work(batches):
        for batch in slices(batches, text):
            texts = split(batch.column(text))
            hashes = texts.hashes()
            ats, all_seeds = [], []
            for size, at, seeds in _seeds(texts, hashes, sizes):
                one, other = _filter_places(seeds)
                hit = np.flatnonzero(passes(one))
                hit = hit[passes(other[hit])]
                if 0 < size <= _WHOLE:
                    # These seeds are whole items, and all their places in a text are equally good.
                    _, first = np.unique(mix(seeds[hit] ^ mix(texts.owner[at[hit]].astype(np.uint64))), return_index=True)
                    hit = hit[np.sort(first)]
                ats.append(at[hit])
                all_seeds.append(seeds[hit])
            if not ats:
                continue
            at, seeds = np.concatenate(ats), np.concatenate(all_seeds)
            if not len(at):
                continue
            order = np.argsort(at, kind="stable")
            at, seeds = at[order], seeds[order]
            owner = texts.owner[at]
            new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (at[1:] - at[:-1] > pad)))
            last = np.append(new[1:], len(at)) - 1
            begin = np.maximum(at[new] - pad, texts.first[owner[new]])
            end = np.minimum(at[last] + pad, texts.first[owner[new] + 1])
            lengths = end - begin
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            words = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], lengths)
            part = np.repeat(np.arange(len(new)), last - new + 1)
            pairs = pa.StructArray.from_arrays(
                [pa.array(seeds.view(np.int64)), pa.array(at - begin[part])], ["seed", "place"])
            yield pa.RecordBatch.from_arrays([
                batch.column(key).take(pa.array(owner[new])),
                pa.array(begin - texts.first[owner[new]]),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64)[words])),
                pa.ListArray.from_arrays(pa.array(np.append(new, len(at)), pa.int32()), pairs),
            ], ["doc", "first", "words", "seeds"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        work, f"doc {kind}, first long, words array<long>, seeds array<struct<seed: long, place: long>>")


def leaks(
    docs: DataFrame, items: DataFrame, window: int = 16, share: float = 0.8,
    key: str = "doc_id", item: str = "item_id", text: str = "text",
) -> DataFrame:
    """(``key``, row, ``item``, first_word, n_same): documents that hold a passage of an item.

    A passage counts if, of ``window`` words in a row (of all words, in a shorter item), at least
    ``share`` are the same words at the same places; A-Z counts as lower case. first_word is where
    the item's first word stands or would stand in the document. n_same is the number of words
    that are the same there. Each pair is returned once, at its best place.
    Documents without a key are told apart by row, a hash of their text that others don't have.
    NULL and empty texts on either side match nothing.
    """
    bench = cut_lineage(_benchmark(items, item, text).where(F.size("seeds") > 0))
    size = F.size("words")
    longest, sizes = bench.agg(F.max(size), F.collect_set(F.when(size < 8, size).otherwise(0))).first()
    seeds = bench.select("item", F.inline("seeds"))
    docs = docs.select(row_key(key, text).alias("_row"), text)
    parts = _stretches(docs, "_row", text, _filter(seeds), (longest or 0) + 1, sorted(sizes)).withColumn("part", F.xxhash64("words"))
    parts = cut_lineage(parts.dropDuplicates(["doc", "first", "part"]))
    hits = parts.select("doc", "first", "part", F.inline("seeds")).join(
        seeds.select("item", "seed", F.col("place").alias("item_place")), "seed")
    shifts = hits.select("doc", "first", "part", "item", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
    pairs = shifts.join(parts.select("doc", "first", "part", F.col("words").alias("doc_words")), ["doc", "first", "part"])
    pairs = pairs.join(bench.select("item", "words"), "item")
    same = F.expr("transform(words, (word, i) -> int(coalesce(get(doc_words, int(shift + i)) = word, false)))")
    width = F.least(F.lit(window), F.size("words"))
    pairs = pairs.select("doc", "item", (F.col("first") + F.col("shift")).alias("first_word"), same.alias("same"), width.alias("width"))
    most = F.expr(
        "array_max(transform(sequence(1, size(same) - width + 1), i -> aggregate(slice(same, i, width), 0, (n, x) -> n + x)))")
    found = pairs.where(most >= F.col("width") * share)
    n_same = F.expr("aggregate(same, 0L, (n, x) -> n + x)")
    best = found.groupBy("doc", "item").agg(F.max(F.struct(n_same.alias("n_same"), (-F.col("first_word")).alias("at"))).alias("best"))
    return best.select(
        F.col("doc.id").alias(key), "doc.row", F.col("item").alias(item), (-F.col("best.at")).alias("first_word"), "best.n_same")

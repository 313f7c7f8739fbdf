"""Removes long strings that occur more than once, anywhere in all texts.

Every window of ``length`` bytes is named by one of its places, the anchor: the start of the short
string in it whose hash is smallest. Equal windows have equal anchors, so only text around anchors
that occur twice can repeat. Neighbouring windows mostly share an anchor and are compared as one
run; only at the ends of repeated passages are windows compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollcall.llm.annotate import annotate
from rollcall.llm.arrays import HELD, Arrays, bucket_of, buckets, build, packed, summed, unpacked
from rollcall.llm.words import SLICE_BYTES, prefix_hashes, slice_hashes, slices, split, sums

_PLACE = np.uint64((1 << 24) - 1)


@dataclass
class Runs:
    """Windows of some texts: which starts share an anchor, and hashes of anchors and whole runs."""

    first: np.ndarray
    last: np.ndarray
    anchors: np.ndarray
    wholes: np.ndarray
    prefixes: np.ndarray
    length: int

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The starts of all windows of the chosen runs, and the hash of each window."""
        sizes = self.last[chosen] - self.first[chosen] + 1
        begins = np.cumsum(sizes) - sizes
        starts = np.arange(sizes.sum()) + np.repeat(self.first[chosen] - begins, sizes)
        return starts, slice_hashes(self.prefixes, starts, starts + self.length)


def find_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Runs:
    """The runs of all windows that lie within one text."""
    short = max(length // 4, 1)
    prefixes = prefix_hashes(data)
    n = len(data) - length + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return Runs(none, none, none.view(np.uint64), none.view(np.uint64), prefixes, length)
    places = np.arange(len(data) - short + 1)
    hashes = slice_hashes(prefixes, places, places + short)
    least = (hashes & ~_PLACE) | places.astype(np.uint64)
    width, reach = length - short + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[:reach - width], least[width - reach:])
    anchors = (least & _PLACE).astype(np.int64)

    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    edges = np.zeros(n + 1, np.int8)
    some = sizes > 0
    edges[offsets[:-1][some]] += 1
    edges[(offsets[:-1] + sizes)[some]] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    new = np.append(True, anchors[1:] != anchors[:-1])
    new[offsets[:-1][some]] = True
    new[1:] |= inside[1:] != inside[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], n) - 1
    first, last = first[inside[first]], last[inside[first]]
    return Runs(first, last, hashes[anchors[first]], slice_hashes(prefixes, first, last + length), prefixes, length)


def _parts(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The bytes of the texts, where each begins, and how far into a long text they are.

    A long text comes in parts that overlap so much that each window is whole in one of them.
    """
    texts = split(column, lower=False)
    if len(texts.offsets) != 2 or len(texts.data) <= 2 * SLICE_BYTES:
        yield texts.data, texts.offsets, 0
        return
    for begin in range(0, len(texts.data) - length + 1, SLICE_BYTES):
        data = texts.data[begin:begin + SLICE_BYTES + length - 1]
        yield data, np.array([0, len(data)]), begin


def _blocks(docs: DataFrame, text: str, length: int, gather, n: int) -> DataFrame:
    """(bucket, kind, keys, values) of what ``gather`` finds in runs, without repeats per task."""

    def send(held: dict[int, list[tuple]]) -> Iterator[pa.RecordBatch]:
        rows = []
        for kind, found in held.items():
            keys, values = (np.concatenate(x) for x in zip(*found))
            if kind:  # pairs: each counts once
                order = np.lexsort((values, keys))
                keys, values = keys[order], values[order]
                new = np.append(True, (keys[1:] != keys[:-1]) | (values[1:] != values[:-1]))[:len(keys)]
                keys, values = keys[new], values[new]
            else:
                keys, values = summed(keys, values)
                values = np.minimum(values, 2)
            cuts = np.searchsorted(bucket_of(keys, n), np.arange(n + 1))
            rows += [(b, kind, packed(keys[i:j], True), packed(values[i:j]))
                     for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
        held.clear()
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                ["bucket", "kind", "keys", "values"])

    def work(batches):
        held: dict[int, list[tuple]] = {}
        n_held = 0
        for batch in slices(batches, text):
            for data, offsets, _ in _parts(batch.column(text), length):
                for kind, keys, values in gather(find_runs(data, offsets, length)):
                    held.setdefault(kind, []).append((keys, values))
                    n_held += len(keys)
                if n_held > HELD:
                    yield from send(held)
                    n_held = 0
        yield from send(held)

    return docs.select(text).mapInArrow(work, "bucket int, kind int, keys binary, values binary")


def _joined(table: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    rows = [r for r in table.to_pylist() if r["kind"] == kind]
    none = np.zeros(0, np.uint64)
    return (np.concatenate([none, *(unpacked(r["keys"], True) for r in rows)]),
            np.concatenate([none, *(unpacked(r["values"]) for r in rows)]))


def _often(table: pa.Table) -> np.ndarray:
    keys, counts = summed(*_joined(table, 0))
    return keys[counts > 1]


def repeated(docs: DataFrame, length: int = 400, text: str = "text") -> tuple[Arrays, Arrays]:
    """Hashes of repeated runs and of anchors with different runs, and of repeated windows there."""
    n = buckets(docs, text)

    def at_runs(found: Runs):
        return [(0, found.wholes, np.ones(len(found.wholes), np.uint64)), (1, found.anchors, found.wholes)]

    def reduce_runs(_: int, table: pa.Table) -> dict[str, np.ndarray]:
        anchors, wholes = _joined(table, 1)
        order = np.lexsort((wholes, anchors))
        anchors, wholes = anchors[order], wholes[order]
        differ = (anchors[1:] == anchors[:-1]) & (wholes[1:] != wholes[:-1])
        return {"runs": _often(table), "open": np.unique(anchors[1:][differ])}

    runs = build(_blocks(docs, text, length, at_runs, n), {"runs": "u8", "open": "u8"}, reduce_runs, "repeated-runs")

    def at_ends(found: Runs):
        _, hashes = found.windows(np.flatnonzero(runs.has("open", found.anchors)))
        return [(0, hashes, np.ones(len(hashes), np.uint64))]

    ends = _blocks(docs, text, length, at_ends, n)
    return runs, build(ends, {"windows": "u8"}, lambda _, table: {"windows": _often(table)}, "repeated-windows")


def without_repeats(
    docs: DataFrame, length: int = 400, text: str = "text", into: str = "repeats", keep: list[str] | None = None,
    with_text: bool = True,
) -> DataFrame:
    """``docs`` with a struct ``into``: n_bytes, n_removed, n_spans, kept_sha256 and the kept text.

    Every UTF-8 byte that lies in a string of ``length`` bytes which also starts anywhere else, in
    the same text or another, is removed. A cut may split a character; what is left of it is shown
    as a replacement character in the kept text, but not in the hash. NULL and shorter texts have
    nothing removed, and all of a text that repeats as a row is removed from every copy.
    """
    runs, ends = repeated(docs, length, text)

    def find(batch: pa.RecordBatch) -> dict[str, list | np.ndarray]:
        texts = split(batch.column(text), lower=False)
        edges = np.zeros(len(texts.data) + 1, np.int32)
        for data, offsets, begin in _parts(batch.column(text), length):
            found = find_runs(data, offsets, length)
            whole = runs.has("runs", found.wholes)
            np.add.at(edges, found.first[whole] + begin, 1)
            np.add.at(edges, found.last[whole] + length + begin, -1)
            rest = np.flatnonzero(~whole)
            starts, hashes = found.windows(rest[runs.has("open", found.anchors[rest])])
            starts = starts[ends.has("windows", hashes)] + begin
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + length, -1)
        removed = np.cumsum(edges[:-1]) > 0
        opens = removed.copy()
        opens[1:] &= ~removed[:-1]
        inner = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        opens[inner] = removed[inner]
        kept = [texts.data[a:b][~removed[a:b]].tobytes() for a, b in zip(texts.offsets, texts.offsets[1:])]
        out = {
            "n_bytes": np.diff(texts.offsets),
            "n_removed": sums(removed, texts.offsets),
            "n_spans": sums(opens, texts.offsets),
            "kept_sha256": [hashlib.sha256(rest).hexdigest() for rest in kept],
        }
        return out | ({"kept": [rest.decode("utf-8", "replace") for rest in kept]} if with_text else {})

    fields = "n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept string" * with_text
    return annotate(docs, into, fields, find, text, keep)

"""Words of whole texts as numpy arrays, straight from the UTF-8 bytes Spark hands to a task.

``mapInArrow`` delivers a text column as one byte buffer with offsets. Splitting and hashing
words on that buffer costs a few nanoseconds a byte and creates no Python object per word.
All separators are ASCII, so cutting bytes never cuts a character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words that white space (space, tab to carriage return) separates.
SPACED = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Bytes of words made of a-z, digits and every character beyond ASCII.
LETTERED = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122))

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over a 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@dataclass
class Texts:
    """Some whole texts: their bytes in a row, where each begins, and the same for words."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, the same in every process."""
        return hash_slices(self.data, self.starts, self.ends - self.starts)

    def word(self, i: int) -> str:
        return self.data[self.starts[i]:self.ends[i]].tobytes().decode("utf-8", "replace")


def hash_slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hashes many short byte slices, eight bytes of all of them at a time."""
    out = mix(lengths.astype(np.uint64) + _MIX)
    if not len(starts):
        return out
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    which, at = np.arange(len(starts)), 0
    while len(which):
        left = np.minimum(lengths[which] - at, 8)
        out[which] = mix(out[which] ^ (eights[starts[which] + at] & _MASKS[left]))
        at += 8
        which = which[lengths[which] > at]
    return out


def split(column: pa.Array, kind: np.ndarray = SPACED, lower: bool = True) -> Texts:
    """Finds the words of every text of an Arrow string column; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    raw = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    data = raw[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = kind[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    begins[edges] = inside[edges]
    stops = inside[:-1] & ~inside[1:]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Texts(data, offsets, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches so that each holds about ``SLICE_BYTES`` of text, or one long text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, begin = np.cumsum(sizes, dtype=np.int64), 0
        while begin < len(sizes):
            before = total[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, before + SLICE_BYTES, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def windows(hashes: np.ndarray, places: Iterable[int]) -> np.ndarray:
    """For every start, one hash of the words at the given places after it.

    The last starts, whose windows would end beyond the array, are left out.
    """
    places = list(places)
    n = max(0, len(hashes) - max(places))
    out = np.zeros(n, np.uint64)
    for k, place in enumerate(places):
        factor = np.uint64((0xD6E8FEB86659FD93 * (2 * k + 3) ** 5 | 1) & (2**64 - 1))
        out += hashes[place:place + n] * factor
    return mix(out)


def whole_windows(texts: Texts, size: int) -> np.ndarray:
    """Which starts have ``size`` words of the same text from there on."""
    owner = texts.owner
    n = max(0, len(owner) - size + 1)
    return owner[:n] == owner[size - 1:size - 1 + n]


def joined(texts: Texts) -> Texts:
    """The same words with exactly one space after each, so that any run of words is one slice."""
    lengths = texts.ends - texts.starts
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    data = np.full(starts[-1], 32, np.uint8)
    if len(lengths):
        kept = np.zeros(len(texts.data) + 1, np.int8)
        kept[texts.starts] = 1
        kept[texts.ends] -= 1
        into = np.ones(len(data), bool)
        into[starts[1:] - 1] = False
        data[into] = texts.data[np.cumsum(kept[:-1], dtype=np.int8).astype(bool)]
    return Texts(data, starts[texts.first], starts[:-1], starts[1:] - 1, texts.first)


_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _left(x: np.ndarray, n: int) -> np.ndarray:
    return (x << np.uint64(n)) | (x >> np.uint64(64 - n))


def xxh64(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of many byte slices at once; with seed 42 it equals Spark's ``xxhash64`` of text."""
    seed = np.uint64(seed)
    out = np.full(len(starts), seed + _P5)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    at = starts.astype(np.int64)
    ends = at + lengths
    with np.errstate(over="ignore"):
        long = np.flatnonzero(lengths >= 32)
        if len(long):
            lanes = [np.full(len(long), v) for v in (seed + _P1 + _P2, seed + _P2, seed, seed - _P1)]
            live = np.arange(len(long))
            while len(live):
                place = at[long[live]]
                for k, lane in enumerate(lanes):
                    lane[live] = _left(lane[live] + eights[place + 8 * k] * _P2, 31) * _P1
                at[long[live]] += 32
                live = live[ends[long[live]] - at[long[live]] >= 32]
            total = sum(_left(lane, n) for lane, n in zip(lanes, (1, 7, 12, 18)))
            for lane in lanes:
                total = (total ^ (_left(lane * _P2, 31) * _P1)) * _P1 + _P4
            out[long] = total
        out += lengths.astype(np.uint64)
        live = np.flatnonzero(ends - at >= 8)
        while len(live):
            lane = _left(eights[at[live]] * _P2, 31) * _P1
            out[live] = _left(out[live] ^ lane, 27) * _P1 + _P4
            at[live] += 8
            live = live[ends[live] - at[live] >= 8]
        live = np.flatnonzero(ends - at >= 4)
        out[live] = _left(out[live] ^ (eights[at[live]] & _MASKS[4]) * _P1, 23) * _P2 + _P3
        at[live] += 4
        live = np.flatnonzero(ends > at)
        while len(live):
            out[live] = _left(out[live] ^ padded[at[live]].astype(np.uint64) * _P5, 11) * _P1
            at[live] += 1
            live = live[ends[live] > at[live]]
        out = (out ^ (out >> np.uint64(33))) * _P2
        out = (out ^ (out >> np.uint64(29))) * _P3
        return out ^ (out >> np.uint64(32))


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each text's values; ``first`` says where each text's values begin."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


#: A random 64-bit value for each byte, an odd factor and its inverse, for hashes of any slice.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MIX)
_FACTOR = 0x9FB21C651E98DF25
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(inverse: int, n: int) -> np.ndarray:
    """The first ``n`` powers of the factor, or of its inverse modulo 2**64."""
    if len(_powers[inverse]) < n:
        factors = np.full(n, pow(_FACTOR, -1, 2**64) if inverse else _FACTOR, np.uint64)
        factors[0] = 1
        _powers[inverse] = np.cumprod(factors)
    return _powers[inverse][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which ``slice_hashes`` gets the hash of any slice in constant time."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(0, len(data)), out=out[1:])
    return out


def slice_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Equal for equal slices of bytes, however long they are and wherever they begin."""
    return mix((prefixes[ends] - prefixes[starts]) * _power(1, len(prefixes))[starts])

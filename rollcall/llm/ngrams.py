"""An interpolated modified Kneser-Ney model of word pairs, counted over a whole corpus.

Counts lie in sorted arrays of hashes that every worker maps into its memory. A word gets a share
of its count after the word before it, and the rest from the number of different words it follows.
The end of a text is a word too; it also stands before the first word of each text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from rollcall.llm.annotate import annotate
from rollcall.llm.arrays import HELD, Arrays, bucket_of, buckets, build, packed, summed, unpacked
from rollcall.llm.words import Texts, hash_slices, mix, slices, split

_END = hash_slices(np.zeros(0, np.uint8), np.zeros(1, np.int64), np.zeros(1, np.int64))[0]
_HALF = np.uint64(32)


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word with an end after each text, and where each text's begin."""
    n = len(texts.counts)
    first = texts.first + np.arange(n + 1)
    out = np.full(first[-1], _END)
    out[np.arange(len(texts.starts)) + texts.owner] = texts.hashes()
    return out, first


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """An even spread of pairs of word numbers below 2**32 that ``_apart`` takes back."""
    return mix(left.astype(np.uint64) << _HALF | right.astype(np.uint64))


def _apart(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two word numbers: undoes each step of ``mix``, last first."""
    x = pairs ^ (pairs >> _HALF)
    x = x * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 2**64))
    x = x ^ (x >> np.uint64(29)) ^ (x >> np.uint64(58))
    x = x * np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
    x = x ^ (x >> _HALF)
    return (x >> _HALF).astype(np.int64), (x & np.uint64(2**32 - 1)).astype(np.int64)


def _sent(keys: np.ndarray, counts: list[np.ndarray], bucket: np.ndarray, n: int) -> pa.RecordBatch:
    """Sorted keys and their counts as one row for each bucket."""
    cuts = np.searchsorted(bucket, np.arange(n + 1))
    rows = [(b, packed(keys[i:j], True), [packed(c[i:j]) for c in counts])
            for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
    return pa.RecordBatch.from_arrays([
        pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary()),
        pa.array([r[2] for r in rows], pa.list_(pa.binary()))], ["bucket", "keys", "counts"])


_SENT = "bucket int, keys binary, counts array<binary>"


def _received(table: pa.Table) -> tuple[np.ndarray, ...]:
    """The sums of what all tasks sent to a bucket."""
    counts = table.column("counts").to_pylist()
    return summed(
        np.concatenate([unpacked(k, True) for k in table.column("keys").to_pylist()]),
        *(np.concatenate([unpacked(row[i]) for row in counts]) for i in range(len(counts[0]))))


def _counted(docs: DataFrame, text: str, keys_of: Callable[[np.ndarray], np.ndarray], n: int) -> DataFrame:
    """How often each key of the texts' tokens is there, summed within a task before it is sent."""

    def work(batches) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        for batch in slices(batches, text):
            held.append(summed(keys_of(tokens(split(batch.column(text)))[0])))
            n_held += len(held[-1][0])
            if n_held > HELD:
                held = [summed(*map(np.concatenate, zip(*held)))]
                n_held = len(held[0][0])
                if n_held > HELD // 2:
                    yield _sent(held[0][0], [held[0][1]], bucket_of(held[0][0], n), n)
                    held, n_held = [], 0
        if held:
            keys, counts = summed(*map(np.concatenate, zip(*held)))
            yield _sent(keys, [counts], bucket_of(keys, n), n)

    return docs.select(text).mapInArrow(work, _SENT)


def _before(found: np.ndarray) -> np.ndarray:
    """The token before each one; an end stands before the first."""
    return np.concatenate([np.full(min(1, len(found)), _END), found[:-1]])


def _numbered(words: Arrays, hashes: np.ndarray) -> np.ndarray:
    """The number of each word in the vocabulary, or -1."""
    distinct, at = np.unique(hashes, return_inverse=True)
    return words.find("words", distinct)[at]


def _discounts(n: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from the numbers of keys counted 1 to 4 times.

    Where there are too few keys to tell, half a count is taken off.
    """
    if min(n) <= 0:
        return np.array([0, 0.5, 0.5, 0.5])
    share = n[0] / (n[0] + 2 * n[1])
    found = [k - (k + 1) * share * n[k] / n[k - 1] for k in (1, 2, 3)]
    return np.array([0, *(float(np.clip(d, 0.01, k)) for k, d in enumerate(found, start=1))])


@dataclass(frozen=True)
class Model:
    """Mapped counts and the few numbers that go with them.

    words has, for each word: hash, count, how many different words it follows (after), and how
    many words follow it once, twice and more often (once, twice, more).
    """

    words: Arrays
    contexts: Arrays
    pairs: Arrays
    n_tokens: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    spare: float

    @property
    def n_words(self) -> int:
        return self.words.lengths["words"]

    def word_shares(self, numbers: np.ndarray) -> np.ndarray:
        """The probability of each word whatever is before it; -1 is a word that was never seen."""
        anything = self.spare / (self.n_words + 1)
        if not self.n_words:
            return np.ones(len(numbers))
        after = self.contexts["after"][numbers].astype(float)
        own = (after - self.word_discounts[np.minimum(after, 3).astype(int)]) / self.pairs.lengths["pairs"]
        return np.where(numbers >= 0, own, 0) + anything

    def shares(self, before: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The probability of each word after the word before it."""
        out = self.word_shares(numbers)
        known = np.flatnonzero(before >= 0)
        if not len(known):
            return out
        context = before[known]
        distinct, at = np.unique(_pairs(context, np.maximum(numbers[known], 0)), return_inverse=True)
        place = self.pairs.find("pairs", distinct)
        count = np.where(place >= 0, self.pairs["counts"][place], 0)[at] * (numbers[known] >= 0)
        total = self.words["counts"][context].astype(float)
        left = sum(self.contexts[name][context] * d for name, d in zip(("once", "twice", "more"), self.pair_discounts[1:]))
        out[known] = (count - self.pair_discounts[np.minimum(count, 3)] + left * out[known]) / total
        return out


def learn(docs: DataFrame, text: str = "text") -> Model:
    """Counts every word and every pair of neighbours in all of ``docs``.

    NULL texts are empty ones, and an empty text has its end. A-Z counts as lower case. The
    vocabulary may have up to 2**32 words. An empty table gives a model that has seen nothing.
    """
    spark = docs.sparkSession
    n = buckets(docs, text)

    def words_in(_: int, table: pa.Table) -> dict[str, np.ndarray]:
        keys, counts = _received(table)
        return {"words": keys, "counts": counts, "total": np.array([counts.sum()])}

    words = build(_counted(docs, text, lambda found: found, n), {"words": "u8", "counts": "u8", "total": "u8"}, words_in, "words")
    n_words = words.lengths["words"]

    def neighbours(found: np.ndarray) -> np.ndarray:
        numbers = _numbered(words, _before(found))
        return _pairs(numbers, np.append(numbers[1:], _numbered(words, found[-1:])))

    def pairs_in(_: int, table: pa.Table) -> dict[str, np.ndarray]:
        keys, counts = _received(table)
        return {"pairs": keys, "counts": counts, "often": np.bincount(np.minimum(counts, 5).astype(int), minlength=6)[1:5]}

    pairs = build(_counted(docs, text, neighbours, n), {"pairs": "u8", "counts": "u4", "often": "u8"}, pairs_in, "word-pairs")

    step = HELD // 2
    parts = spark.range(0, -(-pairs.lengths["pairs"] // step), numPartitions=max(1, -(-pairs.lengths["pairs"] // step)))

    def sides(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.column(0).to_pylist():
                left, right = _apart(pairs["pairs"][part * step:(part + 1) * step])
                counts = np.minimum(pairs["counts"][part * step:(part + 1) * step], 3)
                keys = np.concatenate([left, right]).astype(np.uint64)
                zeros = np.zeros(len(left), np.int64)
                kinds = [np.concatenate([(counts == k).astype(np.int64), zeros]) for k in (1, 2, 3)]
                keys, *sums = summed(keys, *kinds, np.concatenate([zeros, zeros + 1]))
                yield _sent(keys, sums, keys.astype(np.int64) * n // n_words, n)

    def contexts_in(_: int, table: pa.Table) -> dict[str, np.ndarray]:
        # Every word follows some word, so the keys of a bucket are all the numbers it covers.
        _, once, twice, more, after = _received(table)
        often = np.bincount(np.minimum(after, 5).astype(int), minlength=6)[1:5]
        return {"once": once, "twice": twice, "more": more, "after": after, "often": often}

    kinds = {"once": "u4", "twice": "u4", "more": "u4", "after": "u4", "often": "u8"}
    contexts = build(parts.mapInArrow(sides, _SENT), kinds, contexts_in, "word-contexts")

    pair_often, word_often = (a["often"].reshape(-1, 4).sum(axis=0).astype(float) for a in (pairs, contexts))
    discounts = _discounts(word_often)
    taken = (discounts[1:3] * word_often[:2]).sum() + discounts[3] * (n_words - word_often[:2].sum())
    return Model(words, contexts, pairs, int(words["total"].sum()), _discounts(pair_often), discounts,
                 taken / pairs.lengths["pairs"] if n_words else 1.0)


def with_scores(
    docs: DataFrame, model: Model, text: str = "text", into: str = "ngrams", keep: list[str | Column] | None = None
) -> DataFrame:
    """``docs`` with a struct ``into``: n_tokens, n_known, word_score, score and perplexity.

    score is the log10 probability of the whole text with its end; word_score is that of a model
    that adds one to each word's count and ignores its neighbours. NULL texts are empty ones.
    """

    def find(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        found, first = tokens(split(batch.column(text)))
        numbers = _numbered(model.words, found)
        before = _numbered(model.words, _before(found))
        counts = np.where(numbers >= 0, model.words["counts"][numbers], 0) if model.n_words else np.zeros(len(found))
        single = np.log10((counts + 1.0) / (model.n_tokens + model.n_words + 1))
        score = np.add.reduceat(np.log10(model.shares(before, numbers)), first[:-1])
        return {
            "n_tokens": np.diff(first),
            "n_known": np.add.reduceat((counts > 0).astype(np.int64), first[:-1]),
            "word_score": np.add.reduceat(single, first[:-1]),
            "score": score,
            "perplexity": 10 ** np.minimum(-score / np.diff(first), 300),
        }

    return annotate(docs, into, "n_tokens long, n_known long, word_score double, score double, perplexity double", find, text, keep)

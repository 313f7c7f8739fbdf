"""Toxicity by a classifier chain: each category's model also sees the earlier categories' scores.

The models are linear over the presence of telling words and word beginnings. A later model is trained on earlier
scores from models that had not seen the same document, so it learns how far to trust them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.annotate import annotate
from rollcall.llm.words import LETTERED, Texts, hash_slices, mix, split, sums
from rollcall.session import cut_lineage

_FOLDS = 3
_BEGINNING = 4
_FIT_TASKS = 6


@dataclass(frozen=True)
class Chain:
    """Telling words as sorted hashes, and per category weights for them and earlier scores."""

    categories: tuple[str, ...]
    words: np.ndarray
    weights: tuple[np.ndarray, ...]
    earlier: tuple[np.ndarray, ...]
    biases: tuple[float, ...]

    def scores(self, texts: Texts) -> list[np.ndarray]:
        """The probability of each category for each text."""
        owner, at = present(texts, self.words)
        first = np.searchsorted(owner, np.arange(len(texts.offsets)))
        found: list[np.ndarray] = []
        for weights, earlier, bias in zip(self.weights, self.earlier, self.biases):
            total = sums(weights[at], first) + bias + sum((w * p for w, p in zip(earlier, found)), 0.0)
            found.append(1 / (1 + np.exp(-np.clip(total, -500, 500))))
        return found


def _signs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of their first four characters, which inflected words share."""
    characters = np.flatnonzero((texts.data & 0xC0) != 0x80)
    begins = np.searchsorted(characters, texts.starts)
    fifth = np.append(characters, np.full(_BEGINNING, len(texts.data)))[begins + _BEGINNING]
    long = np.flatnonzero(fifth < texts.ends)
    beginnings = hash_slices(texts.data, texts.starts[long], fifth[long] - texts.starts[long])
    return np.concatenate([texts.hashes(), mix(beginnings)]), np.concatenate([texts.owner, texts.owner[long]])


def present(texts: Texts, words: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct signs of each text as (text, sign): hashes, or places in ``words`` if given."""
    hashes, owner = _signs(texts)
    if words is not None:
        at = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
        known = np.flatnonzero(words[at] == hashes) if len(words) else np.zeros(0, np.int64)
        pairs = np.unique(owner[known] * max(len(words), 1) + at[known])
        return np.divmod(pairs, max(len(words), 1))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[:len(hashes)]
    return owner[new], hashes[new]


def _telling(rows: DataFrame, categories: Sequence[str], most: int) -> np.ndarray:
    """The words whose presence says most about a category, by the chi-squared statistic."""
    totals = rows.agg(F.count(F.lit(1)), *[F.sum(c) for c in categories]).first()
    n = float(totals[0] or 0)
    words = rows.select(*categories, F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in categories]).where("n >= 3")
    best = F.lit(0.0)
    for category, total in zip(categories, totals[1:]):
        share = (total or 0) / n if n else 0.0
        if 0 < share < 1:
            miss = F.col(category) - F.col("n") * share
            best = F.greatest(best, miss * miss / (F.col("n") * share * (1 - share)))
    found = words.select("word", best.alias("tells")).orderBy(F.desc("tells"), "word").limit(most).collect()
    return np.sort(np.array([r.word for r in found], np.int64).view(np.uint64))


def learn(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], most: int = 20_000, most_words: int = 2_000,
    key: str = "doc_id", text: str = "text",
) -> Chain | None:
    """A chain fitted on at most ``most`` labelled documents, chosen by a hash of their key.

    ``labels`` has ``key`` and a 0/1 column for each of ``categories``, in the chain's order; rows
    with a NULL among them are left out, and of repeated keys one row counts. Without labelled
    documents of both kinds in every category, or without a word that three of them share, there
    is no chain, and None is returned.
    """
    labels = labels.select(F.col(key).alias("_key"), *categories).dropna().dropDuplicates(["_key"])
    chosen = labels.orderBy(F.xxhash64("_key"), "_key").limit(most)
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    texts = texts.join(F.broadcast(chosen), "_key").dropDuplicates(["_key"])

    def words(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = split(batch.column("_text"), LETTERED)
        owner, hashes = present(found)
        offsets = np.searchsorted(owner, np.arange(len(found.offsets)))
        return {"words": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64)))}

    rows = annotate(texts, "_found", "words array<long>", words, "_text", keep=["_key", *categories])
    # The sample is small, whatever the table; few partitions keep the many passes of a fit short.
    rows = cut_lineage(rows.select("_key", *categories, F.col("_found.words").alias("words"))).coalesce(_FIT_TASKS).persist()
    try:
        kinds = rows.agg(*[F.count_distinct(c) for c in categories]).first()
        if min(kinds) < 2:
            return None
        telling = _telling(rows, categories, most_words)
        return _fit(rows, telling, tuple(categories)) if len(telling) else None
    finally:
        rows.unpersist()


def _fit(rows: DataFrame, telling: np.ndarray, categories: tuple[str, ...]) -> Chain:
    size = len(telling) + len(categories)

    @F.udf(VectorUDT())
    def features(words, earlier):
        hashes = np.array(words, np.int64).view(np.uint64)
        at = np.minimum(np.searchsorted(telling, hashes), len(telling) - 1)
        at = np.unique(at[telling[at] == hashes])
        places = np.concatenate([at, len(telling) + np.arange(len(earlier))])
        return SparseVector(size, places, np.concatenate([np.ones(len(at)), earlier]))

    fold = F.pmod(F.xxhash64("_key", F.lit("fold")), F.lit(_FOLDS))
    data = rows.withColumn("fold", fold).withColumn("earlier", F.array().cast("array<double>"))
    weights, earlier, biases, kept = [], [], [], []
    for number, category in enumerate(categories):
        ready = data.withColumn("features", features("words", "earlier")).withColumn("label", F.col(category).cast("double")).persist()
        kept.append(ready)
        model = LogisticRegression(regParam=1e-4, elasticNetParam=0.5, maxIter=40, standardization=False)
        whole = model.fit(ready)
        found = whole.coefficients.toArray()
        weights.append(found[:len(telling)])
        earlier.append(found[len(telling):len(telling) + number])
        biases.append(float(whole.intercept))
        if number + 1 < len(categories):
            parts = [(model.fit(ready.where(F.col("fold") != k)), k) for k in range(_FOLDS)]
            vectors = [(part.coefficients.toArray(), float(part.intercept)) for part, _ in parts]

            @F.udf("double")
            def unseen(vector, fold, vectors=tuple(vectors)):
                coefficients, bias = vectors[fold]
                return float(1 / (1 + np.exp(-(vector.dot(coefficients) + bias))))

            data = ready.withColumn("earlier", F.concat("earlier", F.array(unseen("features", "fold")))).drop("features", "label")
    for ready in kept:
        ready.unpersist()
    return Chain(categories, telling, tuple(weights), tuple(earlier), tuple(biases))


def with_scores(
    docs: DataFrame, chain: Chain, text: str = "text", into: str = "toxicity", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with a struct ``into`` that holds the probability of each of the chain's categories.

    NULL and empty texts get the scores of a text without telling words. An existing column
    called ``into`` is replaced.
    """

    def find(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        return dict(zip(chain.categories, chain.scores(split(batch.column(text), LETTERED))))

    return annotate(docs, into, ", ".join(f"`{c}` double" for c in chain.categories), find, text, keep)

"""The language model against plain dictionaries of counts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from rollcall.llm.ngrams import _discounts, learn, with_scores

TEXTS = [None, "", "the cat sat on the mat", "The dog sat on the cat", "a b a b a b a c", "x\ty\nz", "the the the"]


def corpus() -> list[str | None]:
    rng = np.random.default_rng(3)
    return TEXTS + [" ".join(f"w{n}" for n in rng.zipf(1.5, 40) % 50) for _ in range(40)]


class Plain:
    def __init__(self, texts):
        lines = [["</s>", *(text or "").lower().split(), "</s>"] for text in texts]
        self.pairs = Counter(pair for line in lines for pair in zip(line, line[1:]))
        self.words = Counter(word for line in lines for word in line[1:])
        self.after = Counter(word for _, word in self.pairs)
        self.d2 = _discounts(np.array([sum(c == k for c in self.pairs.values()) for k in range(1, 5)], float))
        self.d1 = _discounts(np.array([sum(c == k for c in self.after.values()) for k in range(1, 5)], float))

    def share(self, before, word):
        n = len(self.pairs)
        spare = sum(self.d1[min(c, 3)] for c in self.after.values()) / n
        low = (self.after[word] - self.d1[min(self.after[word], 3)]) / n + spare / (len(self.words) + 1)
        if not self.words[before]:
            return low
        followers = [c for (left, _), c in self.pairs.items() if left == before]
        count = self.pairs[before, word]
        left = sum(self.d2[min(c, 3)] for c in followers)
        return (count - self.d2[min(count, 3)] + left * low) / self.words[before]


def test_scores_equal_plain_ones_and_shares_sum_to_one(spark):
    texts = corpus()
    docs = spark.createDataFrame(list(enumerate(texts)), "ngrams int, text string").repartition(3)
    seen = docs.where("ngrams % 4 > 0")
    model, plain = learn(seen), Plain([t for i, t in enumerate(texts) if i % 4])
    n, v = sum(plain.words.values()), len(plain.words)
    assert (model.n_tokens, model.n_words) == (n, v)
    for row in with_scores(docs, model, into="found").collect():
        line = ["</s>", *(texts[row.ngrams] or "").lower().split(), "</s>"]
        assert row.found.n_tokens == len(line) - 1
        assert row.found.n_known == sum(plain.words[w] > 0 for w in line[1:])
        single = sum(math.log10((plain.words[w] + 1) / (n + v + 1)) for w in line[1:])
        assert math.isclose(row.found.word_score, single, rel_tol=1e-12)
        score = sum(math.log10(plain.share(*pair)) for pair in zip(line, line[1:]))
        assert math.isclose(row.found.score, score, rel_tol=1e-9), texts[row.ngrams]
    for before in ("the", "</s>", "w1", "never seen"):
        assert math.isclose(sum(plain.share(before, w) for w in [*plain.words, "never seen"]), 1)


def test_a_model_of_nothing_scores_everything(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = learn(docs.limit(0))
    assert [r.ngrams.score for r in with_scores(docs, model).collect()] == [0.0, 0.0]
    assert with_scores(docs.limit(0), learn(docs)).count() == 0

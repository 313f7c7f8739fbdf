"""Quality rules as a ledger: each rule is evaluated once and leaves one bit per document.

Policies are bit masks over that ledger. Trying another policy, or asking what each rule of a
policy costs, reads the ledger again and never the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.annotate import annotate
from rollcall.llm.words import SPACED, mix, prefix_hashes, slice_hashes, split, sums, whole_windows, windows

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
    "n_repeat_words long, n_doubled_words long, n_letters long, n_capitals long"
)


@dataclass(frozen=True)
class Rule:
    """A test that a document fails when ``fails`` is true of its measurements."""

    name: str
    fails: Callable[[dict[str, np.ndarray]], np.ndarray]


#: The position of a rule is its bit. New rules go at the end, so stored ledgers stay readable.
RULES = (
    Rule("few_words", lambda m: m["n_words"] < 20),
    Rule("repeated_windows", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
    Rule("symbols", lambda m: 10 * m["n_symbols"] > 3 * m["n_words"]),
    Rule("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"])),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("few_letters", lambda m: 2 * m["n_letters"] < m["word_chars"]),
    Rule("shouting", lambda m: 10 * m["n_capitals"] > 7 * m["n_letters"]),
    Rule("stuttering", lambda m: 10 * m["n_doubled_words"] > 3 * m["n_words"]),
)


@dataclass(frozen=True)
class Policy:
    """A named version of the choice of rules that reject a document."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [rule.name for rule in RULES]
        return sum(1 << names.index(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_windows"))
PROSE = Policy("prose-1", tuple(rule.name for rule in RULES))

_IS = np.zeros((4, 256), bool)
_IS[0, [ord(c) for c in "#*$%&|<>"]] = True
_IS[1] = (np.arange(256) & 0xC0) != 0x80
_IS[2, [*range(65, 91), *range(97, 123), *range(0xC0, 256)]] = True
_IS[3, 65:91] = True


def _within(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return sums(flags, offsets).astype(np.int64)


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal another entry of the same owner, and which equal an earlier one."""
    key = mix(hashes ^ mix(owner.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = key[order[1:]] == key[order[:-1]]
    again, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    again[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return again, later


def measure(column: pa.Array, window: int = 8) -> dict[str, np.ndarray]:
    """The measurements of whole texts; a NULL text measures as an empty one."""
    texts = split(column, SPACED, lower=False)
    data, offsets = texts.data, texts.offsets
    inside = SPACED[data]
    newlines = np.flatnonzero(data == 10)
    begins = np.unique(np.concatenate([newlines + 1, offsets[:-1]]))
    begins = begins[begins < len(data)]
    line_owner = np.searchsorted(offsets, begins, "right") - 1
    ends = np.append(newlines, len(data))[np.searchsorted(newlines, begins)]
    ends = np.minimum(ends, offsets[line_owner + 1])
    words = np.concatenate([[0], np.cumsum(inside)])
    full = words[ends] > words[begins]
    begins, ends, line_owner = begins[full], ends[full], line_owner[full]
    _, later = _repeated(line_owner, slice_hashes(prefix_hashes(data), begins, ends))
    n = len(offsets) - 1

    hashes, owner = texts.hashes(), texts.owner
    doubled = np.zeros(len(hashes), bool)
    doubled[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    whole = np.flatnonzero(whole_windows(texts, window))
    again, _ = _repeated(owner[whole], windows(hashes, range(window))[whole])
    covered = np.zeros(len(texts.starts) + 1, np.int64)
    np.add.at(covered, whole[again], 1)
    np.add.at(covered, whole[again] + window, -1)
    return {
        "n_words": texts.counts.astype(np.int64),
        "word_chars": _within(_IS[1][data] & inside, offsets),
        "n_symbols": _within(_IS[0][data], offsets),
        "n_lines": np.bincount(line_owner, minlength=n).astype(np.int64),
        "n_dup_lines": np.bincount(line_owner[later], minlength=n).astype(np.int64),
        "n_repeat_words": sums(np.cumsum(covered)[:-1] > 0, texts.first).astype(np.int64),
        "n_doubled_words": sums(doubled, texts.first).astype(np.int64),
        "n_letters": _within(_IS[2][data], offsets),
        "n_capitals": _within(_IS[3][data], offsets),
    }


def ledger(docs: DataFrame, text: str = "text", into: str = "ledger", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct ``into``: every measurement and ``failures``, one bit per rule.

    NULL and empty texts have no words and fail ``few_words``. Repeated rows are measured
    each on their own. An existing column called ``into`` is replaced.
    """

    def find(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        measures = measure(batch.column(text))
        bits = sum(rule.fails(measures).astype(np.int64) << bit for bit, rule in enumerate(RULES))
        return measures | {"failures": bits}

    return annotate(docs, into, f"{MEASURES}, failures long", find, text, keep)


def passes(policy: Policy, failures: Column) -> Column:
    """True where none of the policy's rules failed."""
    return failures.bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledgers: DataFrame, policies: list[Policy], failures: str = "ledger.failures") -> DataFrame:
    """Per policy and rule: documents that fail it, and those that only this rule rejects."""
    bits = F.col(failures)
    counts = [
        F.struct(
            F.lit(policy.name).alias("policy"), F.lit(rule.name).alias("rule"),
            F.count_if(bits.bitwiseAND(F.lit(1 << bit)) != 0).alias("n_failing"),
            F.count_if(bits.bitwiseAND(F.lit(policy.mask)) == 1 << bit).alias("n_rejected_alone"),
        )
        for policy in policies for bit, rule in enumerate(RULES) if rule.name in policy.rules
    ]
    return ledgers.agg(F.array(*counts).alias("all")).select(F.inline("all"))

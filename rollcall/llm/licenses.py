"""Licence notices in texts, by matching statistics over an automaton of all notices.

The automaton knows every run of words that occurs in any notice. Reading a text through it gives,
at each word, the longest such run that ends there. Long runs are chained in the notice's order,
and the chain says which part of the notice the text holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollcall.llm.annotate import annotate
from rollcall.llm.words import LETTERED, mix, split

#: Short phrases that name a licence wherever they stand.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Notices that authors put on their work, by the label they stand for.
NOTICES = {
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "gpl-3": "This work is licensed under the GNU General Public License, version 3",
    "gpl-3-or-later": """This program is free software: you can redistribute it and/or modify it under
        the terms of the GNU General Public License as published by the Free Software Foundation,
        either version 3 of the License, or (at your option) any later version""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at""",
}

_CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")
#: One-line notices by label. Where one is part of a longer one, only the longer one counts.
LINES = {
    "apache-2.0": (
        "apache license version 2 0", "apache license 2 0", "apache 2 0 license", "apache software license version 2 0",
        "spdx license identifier apache 2 0"),
    "bsd": (
        "under the bsd license", "under a bsd license", "under a bsd style license", "bsd 2 clause", "bsd 3 clause",
        "spdx license identifier bsd"),
    "cc-by-nc": tuple(
        f"{name} {version}" for name in ("cc by nc", "creative commons attribution noncommercial") for version in _CC_VERSIONS),
    "cc-by-sa": tuple(
        f"{name} {version}" for name in ("cc by sa", "creative commons attribution sharealike") for version in _CC_VERSIONS),
    "gpl-3": (
        "gnu general public license version 3", "gnu general public license v3", "gnu gpl version 3", "gnu gpl v3",
        "under the gpl v3", "under the gplv3", "spdx license identifier gpl 3 0"),
    "gpl-3-or-later": (
        "gnu general public license version 3 or later", "gnu general public license v3 or later",
        "gnu general public license version 3 or any later version",
        "gnu general public license version 3 or at your option any later version",
        "gnu gpl version 3 or later", "gnu gpl v3 or later", "spdx license identifier gpl 3 0 or later"),
    "mit": ("under the mit license", "under an mit license", "under the terms of the mit license", "spdx license identifier mit"),
    "mit-0": ("spdx license identifier mit 0",),
    "mpl-2.0": (
        "mozilla public license version 2 0", "mozilla public license v 2 0", "mozilla public license 2 0",
        "spdx license identifier mpl 2 0"),
}
#: Notices of fewer words count only if all of them are there: one word can make it another licence.
_WHOLE_BELOW = 16

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text))


def terms(least: int = _WHOLE_BELOW) -> list[tuple[str, str]]:
    """(label, passage): the paragraphs of the licence texts, short ones together with the next.

    The files leave out paragraphs that other licences have too, as those don't tell which it is.
    """
    found = []
    for file in sorted(resources.files(__package__).joinpath("terms").iterdir(), key=lambda f: f.name):
        passage = ""
        for paragraph in re.split(r"\n\s*\n", file.read_text(encoding="utf-8")):
            passage += paragraph + "\n"
            if len(words_of(passage)) >= least:
                found.append((file.name.removesuffix(".txt"), passage))
                passage = ""
    return found


def templates() -> list[tuple[str, str]]:
    """(label, text) of everything that stands for a licence: notices, one-line notices and terms."""
    return [*NOTICES.items(), *((label, line) for label, lines in LINES.items() for line in lines), *terms()]


@dataclass
class _State:
    length: int
    link: int
    next: dict[int, int] = field(default_factory=dict)
    #: One place of the state's longest run in each notice that has it: the word after its end.
    ends: dict[int, int] = field(default_factory=dict)


class Automaton:
    """The generalised suffix automaton of several word sequences."""

    def __init__(self, sequences: list[list[int]]):
        self.states = [_State(0, -1)]
        self.lengths = [len(sequence) for sequence in sequences]
        for number, sequence in enumerate(sequences):
            last = 0
            for end, word in enumerate(sequence, start=1):
                last = self._extend(last, word)
                self.states[last].ends.setdefault(number, end)
        # What ends at a long run also ends at the shorter runs that close it.
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            for number, end in state.ends.items():
                self.states[state.link].ends.setdefault(number, end)
        self.whole = [self._whole(at) for at in range(len(self.states))]

    def _extend(self, last: int, word: int) -> int:
        known = self.states[last].next.get(word)
        if known is not None and self.states[known].length == self.states[last].length + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        made = len(self.states)
        self.states.append(_State(self.states[last].length + 1, 0))
        at = last
        while at >= 0 and word not in self.states[at].next:
            self.states[at].next[word] = made
            at = self.states[at].link
        if at >= 0:
            target = self.states[at].next[word]
            exact = self.states[target].length == self.states[at].length + 1
            self.states[made].link = target if exact else self._split(at, word, target)
        return made

    def _split(self, at: int, word: int, target: int) -> int:
        """Gives the shorter runs of ``target`` that follow ``at`` a state of their own."""
        old, made = self.states[target], len(self.states)
        self.states.append(_State(self.states[at].length + 1, old.link, dict(old.next), dict(old.ends)))
        old.link = made
        while at >= 0 and self.states[at].next.get(word) == target:
            self.states[at].next[word] = made
            at = self.states[at].link
        return made

    def _whole(self, at: int) -> list[int]:
        """The sequences that are, as a whole, an end of the state's runs."""
        found = []
        while at > 0:
            state = self.states[at]
            found += [n for n, end in state.ends.items() if end == self.lengths[n] == state.length]
            at = state.link
        return found

    def statistics(self, words: Iterator[int]) -> Iterator[tuple[int, int]]:
        """For each word, the state and length of the longest known run that ends with it."""
        at = length = 0
        for word in words:
            while at and word not in self.states[at].next:
                at = self.states[at].link
                length = self.states[at].length
            if word in self.states[at].next:
                at, length = self.states[at].next[word], length + 1
            yield at, length


@dataclass(frozen=True)
class Found:
    """What one text holds: phrase places as (word, phrase), and the covered share of notices."""

    places: list[tuple[int, int]]
    shares: dict[int, float]


class Scanner:
    """Reads the words of texts through the automaton of all phrases and notices.

    ``notices`` are pairs of a label and a text; a label may have several texts, and each is
    judged on its own. A run must have ``shortest`` words to count towards a notice, and two runs
    of a chain may have at most ``gap`` other words between them.
    """

    def __init__(self, phrases: Mapping[str, str], notices: Iterable[tuple[str, str]], shortest: int = 3, gap: int = 8):
        notices = list(notices)
        texts = [*phrases, *(text for _, text in notices)]
        self.labels = [*phrases.values(), *(label for label, _ in notices)]
        self.n_phrases, self.shortest, self.gap = len(phrases), shortest, gap
        found = split(pa.array(texts, pa.string()), LETTERED)
        hashes = found.hashes()
        self.vocabulary = np.unique(hashes)
        numbers = np.searchsorted(self.vocabulary, hashes)
        sequences = [numbers[a:b].tolist() for a, b in zip(found.first, found.first[1:])]
        self.automaton = Automaton(sequences)
        inside = found.owner[1:] == found.owner[:-1]
        pairs = self._pair(hashes[:-1], hashes[1:])
        self.pairs = np.unique(pairs[inside])
        self.short_pairs = pairs[found.first[:-1][found.counts == 2]]
        self.held: dict[int, list[tuple[int, int, int]]] = {}

    @staticmethod
    def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return mix(left ^ mix(right))

    def runs(self, hashes: np.ndarray, owner: np.ndarray) -> list[tuple[int, int]]:
        """Stretches in which each two neighbours are neighbours in a notice too.

        Between them no known run has more than a word, so the automaton can start anew.
        """
        if len(hashes) < 2:
            return []
        pairs = self._pair(hashes[:-1], hashes[1:])
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        joined = np.flatnonzero((self.pairs[at] == pairs) & (owner[1:] == owner[:-1]))
        if not len(joined):
            return []
        new = np.flatnonzero(np.append(True, np.diff(joined) > 1))
        last = np.append(new[1:], len(joined)) - 1
        begin, end = joined[new], joined[last] + 2
        counts = (end - begin >= self.shortest) | np.isin(pairs[begin], self.short_pairs)
        return list(zip(begin[counts].tolist(), end[counts].tolist()))

    def _holders(self, at: int) -> list[tuple[int, int, int]]:
        """(notice, length, end) of the longest close of a state's runs that each notice has."""
        if at not in self.held:
            found, state = {}, at
            while self.automaton.states[state].length >= self.shortest:
                for n, stop in self.automaton.states[state].ends.items():
                    if self.automaton.lengths[n] >= _WHOLE_BELOW and n >= self.n_phrases:
                        found.setdefault(n, (n, self.automaton.states[state].length, stop))
                state = self.automaton.states[state].link
            self.held[at] = list(found.values())
        return self.held[at]

    def scan(self, hashes: np.ndarray, runs: list[tuple[int, int]]) -> Found:
        """What the stretches of one text hold; places count from the first word of ``hashes``."""
        places, lines, chains = [], [], {}
        for begin, end in runs:
            numbers = np.searchsorted(self.vocabulary, hashes[begin:end]).tolist()
            open_runs: dict[int, tuple[int, int]] = {}
            for stop, (state, length) in enumerate(self.automaton.statistics(iter(numbers)), start=begin + 1):
                for n in self.automaton.whole[state]:
                    size = self.automaton.lengths[n]
                    if size <= length and n < self.n_phrases:
                        places.append((stop - size, n))
                    elif size <= length and size < _WHOLE_BELOW:
                        lines.append((stop - size, stop, n))
                now = {n: (min(most, length), at) for n, most, at in self._holders(state)} if length >= self.shortest else {}
                for n, (size, at) in open_runs.items():
                    if now.get(n, (0, 0))[0] != size + 1:
                        chains.setdefault(n, []).append((stop - 1 - size, stop - 1, at - size, at))
                open_runs = now
            for n, (size, at) in open_runs.items():
                chains.setdefault(n, []).append((end - size, end, at - size, at))
        shares = {n: self._covered(parts) / self.automaton.lengths[n] for n, parts in chains.items()}
        shares |= {n: 1.0 for a, b, n in lines if not any(c <= a and b <= d and d - c > b - a for c, d, _ in lines)}
        return Found(sorted(places), shares)

    def _covered(self, parts: list[tuple[int, int, int, int]]) -> int:
        """The most words of a notice that one chain of runs covers, in order and close together."""
        best: list[int] = []
        for i, (begin, end, start, _) in enumerate(parts):
            most = 0
            for j in range(i - 1, -1, -1):
                place, notice = parts[j][1], parts[j][3]
                if begin - place > self.gap:
                    break
                # Words that both runs have count once.
                twice = max(place - begin, notice - start, 0)
                if twice < end - begin:
                    most = max(most, best[j] - twice)
            best.append(end - begin + most)
        return max(best)


def with_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Iterable[tuple[str, str]] | None = None,
    share: float = 0.75, text: str = "text", into: str = "licenses", keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with a struct ``into`` about the licences that each text names.

    n_places, first_word and last_word tell where phrases stand (words count from 0; NULL if there
    is none), phrase_labels what they stand for. labels adds those of ``notices`` (label and text,
    by default ``templates()``) of which at least ``share`` is there; one-line notices must be there
    as a whole. score is the largest share of any notice, and 1 if there is a phrase. NULL and
    empty texts name no licence. An existing column ``into`` is replaced.
    """
    scanner = Scanner(phrases, templates() if notices is None else notices)

    def find(batch: pa.RecordBatch) -> dict[str, list | np.ndarray]:
        texts = split(batch.column(text), LETTERED)
        hashes, n = texts.hashes(), len(texts.counts)
        by_text: dict[int, list[tuple[int, int]]] = {}
        runs = scanner.runs(hashes, texts.owner)
        owners = np.searchsorted(texts.first, [begin for begin, _ in runs], "right") - 1
        for run, owner in zip(runs, owners.tolist()):
            by_text.setdefault(owner, []).append(run)
        out: dict[str, list] = {name: [default] * n for name, default in (
            ("n_places", 0), ("first_word", None), ("last_word", None), ("phrase_labels", []), ("labels", []), ("score", 0.0))}
        for owner, own in by_text.items():
            found = scanner.scan(hashes, own)
            if found.places:
                out["n_places"][owner] = len(found.places)
                out["first_word"][owner] = found.places[0][0] - int(texts.first[owner])
                out["last_word"][owner] = found.places[-1][0] - int(texts.first[owner])
            named = {scanner.labels[k] for _, k in found.places}
            out["phrase_labels"][owner] = sorted(named)
            out["labels"][owner] = sorted(named | {scanner.labels[k] for k, part in found.shares.items() if part >= share})
            out["score"][owner] = 1.0 if named else max(found.shares.values(), default=0.0)
        return out | {"n_words": texts.counts.astype(np.int64)}

    return annotate(
        docs, into, "n_words long, n_places long, first_word long, last_word long, "
        "phrase_labels array<string>, labels array<string>, score double", find, text, keep)

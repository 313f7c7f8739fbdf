"""Licence scans: the automaton against plain search for runs of words."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.licenses import NOTICES, PHRASES, Automaton, terms, with_licenses, words_of

SEQUENCE = st.lists(st.integers(0, 2), min_size=1, max_size=9)


@settings(max_examples=400, deadline=None)
@given(st.lists(SEQUENCE, min_size=1, max_size=4), st.lists(st.integers(0, 3), max_size=20))
def test_matching_statistics_equal_plain_search(sequences, text):
    automaton = Automaton(sequences)
    known = {tuple(s[i:j]): None for s in sequences for i in range(len(s)) for j in range(i + 1, len(s) + 1)}
    for end, (state, length) in enumerate(automaton.statistics(iter(text)), start=1):
        assert length == max((n for n in range(1, end + 1) if tuple(text[end - n:end]) in known), default=0)
        run = text[end - length:end]
        if length:
            for number, stop in automaton.states[state].ends.items():
                assert sequences[number][stop - length:stop] == run
            holders = {n for n, s in enumerate(sequences) if any(s[i:i + length] == run for i in range(len(s)))}
            assert set(automaton.states[state].ends) == holders
        whole = {n for n in automaton.whole[state] if automaton.lengths[n] <= length}
        assert whole == {n for n, s in enumerate(sequences) if len(s) <= end and text[end - len(s):end] == s}


def plain(text: str | None) -> tuple:
    words = words_of(text or "")
    places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                    if words[i:i + len(phrase.split())] == phrase.split())
    return (len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
            sorted({label for _, label in places}))


def test_phrases_and_notices_in_documents(spark):
    mit = NOTICES["mit"].split()
    texts = [
        None, "", "cc", "CC BY", "cc-by cc by, CC\nBY", "All Rights Reserved. all rights reserved",
        "éa general public license von all rights", "The " * 3000 + "general public license", NOTICES["gpl-3"],
        "before " + " ".join(mit[:12] + ["an", "insertion"] + mit[12:]) + " after", " ".join(mit[:9]), "cc by" + " x" * 50,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "licenses int, text string")
    found = with_licenses(docs, into="found")
    rows = {r.licenses: r.found for r in found.collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.n_places, r.first_word, r.last_word, r.phrase_labels) == plain(text), text
    assert rows[8].labels == ["gpl", "gpl-3"]
    assert rows[9].labels == ["mit"] and rows[9].score > 0.9
    assert rows[10].labels == [] and 0 < rows[10].score < 0.75
    assert with_licenses(docs.limit(0)).count() == 0


def test_one_line_notices_and_later_terms(spark):
    wanted = {
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "Released under the MIT License.": ["mit"],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "Licensed under the Apache License, Version 1.1.": [],
        "under the GNU General Public License, version 2": ["gpl"],
        "under the GNU General Public License, version 3 or later": ["gpl", "gpl-3-or-later"],
    }
    passages = terms()
    assert {label for label, _ in passages} == {"apache-2.0", "bsd", "gpl-3", "mit", "mpl-2.0"}
    rows = [*wanted.items(), *((f"before {passage} after", [label]) for label, passage in passages)]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id int, text string")
    found = {r.doc_id: r.licenses.labels for r in with_licenses(docs).collect()}
    for i, (text, labels) in enumerate(rows):
        if i < len(wanted):
            assert found[i] == labels, text
        else:
            assert set(labels) <= set(found[i]), text

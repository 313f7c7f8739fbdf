"""Language by compression: accuracy on texts that were not learned from."""

from __future__ import annotations

import random

from rollcall.llm.language import learn, with_language

WORDS = {
    "en": "the of and to in that was with his from they which there their would about could other time people",
    "de": "der die und das nicht ist mit sich auf für eine auch werden über zwischen können müssen straße größe zeit",
    "fr": "les des est que dans pour une qui sur avec être même très après où français été leur nous quelque",
}


def test_unseen_texts_get_their_language(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(WORDS[lang].split(), k=rng.randrange(12, 900))), lang)
            for i in range(300) for lang in [rng.choice(list(WORDS))]]
    docs = spark.createDataFrame([*rows, (None, "x", "en"), (7, None, "en"), (8, "text", None)], "doc_id long, text string, lang string")
    learned = learn(docs.where("doc_id % 3 > 0"), size=1 << 13)
    assert list(learned) == ["de", "en", "fr"] and all(len(sample) < 1 << 15 for sample in learned.values())
    found = with_language(docs.where("doc_id % 3 = 0").drop("lang"), learned).collect()
    right = [r.language.lang == rows[r.doc_id][2] for r in found if r.doc_id not in (7, 8)]
    assert sum(right) >= 0.98 * len(right)


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, None), (2, ""), (3, "12 34 !? ½ ² ⅷ"), (4, "日本語")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    learned = {"de": b"der die das", "en": b"the of and"}
    assert [r.language.lang for r in with_language(docs, learned).orderBy("doc_id").collect()] == ["und", "und", "und", "de"]
    assert {r.language.lang for r in with_language(docs, {}).collect()} == {"und"}
    assert learn(docs.selectExpr("doc_id", "text", "null as lang")) == {}
    assert with_language(docs.limit(0), learned).count() == 0

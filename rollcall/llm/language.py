"""Language by compression: a text is in the language whose samples help most to compress it."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.annotate import annotate

#: Texts are compressed in pieces of this many characters, as a text of its own soon teaches the
#: compressor more than any sample.
PIECE = 1000
_SAMPLE = 1000
_LETTER = regex.compile(r"\p{L}")
_SHARES = 1 << 30


def learn(docs: DataFrame, size: int = 1 << 16, key: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """A dictionary of about ``size`` bytes of text for each language that ``docs`` names.

    It is a sample of at most ``size`` characters a language, a thousand from any text; which texts
    are in it depends on a hash of the key alone. Rows with a NULL in key, text or language, and
    texts without a letter, teach nothing.
    """
    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(key).alias("order"))
    rows = rows.where(docs[key].isNotNull() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    wanted = 4 * size // _SAMPLE
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(_SHARES, wanted * _SHARES // n))])
    begin = F.pmod("order", F.greatest(F.char_length("text") - _SAMPLE, F.lit(0)) + 1).cast("int") + 1
    sample = rows.where(F.pmod("order", F.lit(_SHARES)) < shares[F.col("lang")]).select(
        "lang", "order", F.substring("text", begin, F.lit(_SAMPLE)).alias("text"))
    learned: dict[str, list[str]] = {name: [] for name in counts}
    for row in sample.orderBy("order", "text").toLocalIterator():
        if sum(map(len, learned[row.lang])) < size:
            learned[row.lang].append(row.text.lower())
    return {name: "\n".join(texts).encode() for name, texts in sorted(learned.items()) if texts}


@cache
def _compressors(samples: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    made = []
    for sample in samples:
        words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters.from_level(
            6, source_size=2 * PIECE, dict_size=len(sample), min_match=4,
            write_content_size=0, write_checksum=0, write_dict_id=0)
        made.append(zstandard.ZstdCompressor(dict_data=words, compression_params=settings))
    return made


def sizes(text: str, samples: tuple[bytes, ...]) -> list[int]:
    """The bytes of the whole text compressed with each sample."""
    text = text.lower()
    pieces = [text[i:i + PIECE].encode("utf-8", "replace") for i in range(0, len(text), PIECE)]
    return [sum(len(c.compress(piece)) for piece in pieces) for c in _compressors(samples)]


def with_language(
    docs: DataFrame, learned: dict[str, bytes], margin: float = 0.01, text: str = "text",
    into: str = "language", keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with a struct ``into``: lang, score and whether the choice is clear.

    score is how much smaller the text gets with the best sample than with the second best, as a
    share; choices below ``margin`` are rejected as not clear. Ties go to the first name. NULL
    texts and texts without a letter are ``und``, and so is everything if no language was learned.
    """
    names, samples = list(learned), tuple(learned.values())

    def find(batch: pa.RecordBatch) -> dict[str, list]:
        langs, scores = [], []
        for value in batch.column(text).to_pylist():
            if not names or value is None or not _LETTER.search(value):
                langs.append("und")
                scores.append(0.0)
                continue
            found = np.array(sizes(value, samples))
            order = np.argsort(found, kind="stable")
            langs.append(names[order[0]])
            scores.append(1 - found[order[0]] / found[order[1]] if len(names) > 1 else 1.0)
        return {"lang": langs, "score": scores, "clear": [score >= margin for score in scores]}

    return annotate(docs, into, "lang string, score double, clear boolean", find, text, keep)


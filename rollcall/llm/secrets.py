"""Secrets in texts: odd strings and assigned values, with a random forest that removes false alarms.

A finding is a place and some measurements. The string itself is never stored.
"""

from __future__ import annotations

import re
from bisect import bisect, insort
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.annotate import annotate
from rollcall.llm.words import split
from rollcall.session import cut_lineage

#: What the forest looks at: the string, the document's path and the words around it.
FEATURES = (
    "length", "digits", "capitals", "transitions", "distinct_pairs", "hexadecimal",
    "dictionary", "assigned", "secret_word", "sample_word", "sample_path",
)
_FINDING = (
    "first_byte long, n_bytes long, label int, " + ", ".join(f"{name} double" for name in FEATURES))

_CANDIDATE = np.zeros(256, bool)
_CANDIDATE[[*range(48, 58), *range(65, 91), *range(97, 123), *map(ord, "+/_-")]] = True
_SHORTEST = 16

_SECRET_WORD = re.compile(rb"(?i)passw|pwd|secret|token|key|credential|auth")
_SAMPLE_WORD = re.compile(rb"(?i)example|sample|dummy|commit|hash|checksum|digest|uuid")
_SAMPLE_PATH = re.compile(r"(?i)test|example|sample|fixture|doc")
_ASSIGNED = re.compile(rb"[=:]>?\s*\\?[\"']?$")
#: A secret's name, and the value that is assigned to it: quoted, or up to a separator.
_NAME = re.compile(rb"(?i)passw|pwd|secret|token|key|credential|auth(?!ors?\b)")
_VALUE = re.compile(
    rb"[=:]+>?\s*(?:(\\?)([\"'])(?P<quoted>(?:(?!\1\2)(?:\\[^\n]|[^\\\n]))+)\1\2"
    rb"|[\"']?(?P<plain>(?:(?!&\w+=)[^\s\"'`,;<>])+)(?<![.:)\]}]))")
_IN_NAME, _QUOTE, _SPACE = (np.isin(np.arange(256), list(kind)) for kind in (
    b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz-", b"\"']\\", b" \t\n\r\x0b\x0c"))
#: Letters without a digit that are assigned to a secret's name count as odd from this length on.
_ODD_LETTERS = 8
_WORDS = re.compile(rb"[a-z]{4,}")
#: Key formats that providers publish: fixed letters, then a fixed number of characters.
_KNOWN = re.compile(rb"AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|xox[abpr]-[0-9A-Za-z-]{20,}|sk_live_[0-9A-Za-z]{24,}")
_NUMBER = re.compile(rb"[0-9_-]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")


def _kind(byte: int) -> int:
    return 0 if byte < 58 and byte > 47 else 1 if 64 < byte < 91 else 2 if 96 < byte < 123 else 3


def _covered(value: bytes, dictionary: Collection[bytes]) -> float:
    """The share of the string that dictionary words cover, the longest word first."""
    covered = 0
    for run in _WORDS.finditer(value.lower()):
        letters, at = run[0], 0
        while at <= len(letters) - 4:
            size = next((n for n in range(min(16, len(letters) - at), 3, -1) if letters[at:at + n] in dictionary), 0)
            covered += size
            at += size or 1
    return covered / len(value)


def describe(value: bytes, before: bytes, after: bytes, path: str | None, dictionary: Collection[bytes]) -> dict:
    """The measurements of a candidate, and its label if its format settles it.

    A provider's key format is a secret, and so is a string that is assigned to a secret's name and
    has digits among other characters, or letters in changing case. Numbers, identifiers, strings
    that consist of dictionary words and other strings without a digit are none, except longer ones
    that are assigned to a secret's name: like all others, those get NULL.
    """
    kinds = [_kind(byte) for byte in value]
    pairs = max(len(value) - 1, 1)
    found = {
        "length": len(value),
        "digits": kinds.count(0) / len(value),
        "capitals": kinds.count(1) / len(value),
        "transitions": sum(a != b for a, b in zip(kinds, kinds[1:])) / pairs,
        "distinct_pairs": len({value[i:i + 2] for i in range(pairs)}) / pairs,
        "hexadecimal": float(re.fullmatch(rb"[0-9a-f]+|[0-9A-F]+", value) is not None),
        "dictionary": _covered(value, dictionary),
        "assigned": float(_ASSIGNED.search(before) is not None),
        "secret_word": float(_SECRET_WORD.search(before) is not None),
        "sample_word": float(_SAMPLE_WORD.search(before + b" " + after) is not None),
        "sample_path": float(_SAMPLE_PATH.search(path or "") is not None),
    }
    named = found["assigned"] and found["secret_word"]
    odd = found["digits"] or (len(value) >= _ODD_LETTERS and found["capitals"] and found["transitions"] > 0.3)
    secret = _KNOWN.search(value) or (named and odd and found["digits"] < 1 and found["dictionary"] < 0.5)
    plain = not found["digits"] and not (named and len(value) >= _ODD_LETTERS)
    none = _NUMBER.fullmatch(value) or found["dictionary"] > 0.7 or plain
    return found | {"label": 1 if secret else 0 if none else None}


def _back_over(kind: np.ndarray, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the bytes of one kind that stand right before each of ``ends`` begin, however many they are."""
    others = np.maximum.accumulate(np.where(kind[data], 0, np.arange(1, len(data) + 1)))
    return np.where(ends > 0, others[ends - 1], 0)


def _assigned(raw: bytes, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
    """(begin, end, begin of the name) of values that are assigned, by = or :, to a secret's name."""
    found = []
    signs = np.flatnonzero((data == ord("=")) | (data == ord(":")))
    texts = np.searchsorted(offsets, signs, "right") - 1
    stops = _back_over(_QUOTE, data, _back_over(_SPACE, data, signs))
    starts = np.maximum(_back_over(_IN_NAME, data, stops), offsets[texts])
    plain_end = 0
    for sign, start, stop, last in zip(signs.tolist(), starts.tolist(), stops.tolist(), offsets[texts + 1].tolist()):
        if sign < plain_end:
            continue
        name = _NAME.search(raw, start, stop)
        value = name and _VALUE.match(raw, sign, last)
        if value:
            found.append((*value.span("quoted" if value["quoted"] else "plain"), name.start()))
            plain_end = value.end() if value["plain"] else plain_end
    return found


def _apart(raw: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans in order and without overlaps.

    Overlapping ones become one. But what stands inside a span with white space, such as a quoted
    text, stays on its own, and the span is cut around it.
    """
    found: list[tuple[int, int, int]] = []
    spaced = [span for span in spans if len(raw[span[0]:span[1]].split(None, 1)) > 1]
    for begin, end, name in sorted(set(spans).difference(spaced)):
        if found and begin < found[-1][1]:
            begin, before, other = found.pop()
            end, name = max(end, before), min(name, other)
        found.append((begin, end, name))
    for begin, end, name in sorted(spaced, key=lambda span: span[1] - span[0]):
        at, pieces = max(bisect(found, (begin,)) - 1, 0), []
        while at < len(found) and found[at][0] < end:
            if found[at][1] > begin:
                pieces.append((begin, found[at][0]))
                begin = found[at][1]
            at += 1
        for start, stop in [*pieces, (begin, end)]:
            piece = raw[start:stop]
            start += len(piece) - len(piece.lstrip())
            if piece.strip():
                insort(found, (start, start + len(piece.strip()), name))
    return found


def with_candidates(
    docs: DataFrame, dictionary: Collection[bytes] = frozenset(), text: str = "text", path: str = "source",
    into: str = "candidates", keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with an array ``into`` of every string that could be a secret.

    Candidates are values of any kind that are assigned to a secret's name, and 16 or more letters,
    digits or +/_- in a row with a digit or a provider's key among them.
    ``dictionary`` holds lower-case words of four to sixteen letters. A NULL path is like an
    empty one; NULL and empty texts have no candidates. An existing column ``into`` is replaced.
    """

    def find(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = split(batch.column(text), _CANDIDATE, lower=False)
        long = np.flatnonzero(texts.ends - texts.starts >= _SHORTEST)
        digits = np.concatenate([[0], np.cumsum((texts.data > 47) & (texts.data < 58))])
        some = digits[texts.ends[long]] > digits[texts.starts[long]]
        raw = texts.data.tobytes()
        spans = [(start, end, start) for start, end, digit in zip(texts.starts[long].tolist(), texts.ends[long].tolist(), some.tolist())
                 if digit or _KNOWN.search(raw, start, end)]
        spans = _apart(raw, spans + _assigned(raw, texts.data, texts.offsets))
        owner = np.searchsorted(texts.offsets, np.array([start for start, _, _ in spans], np.int64), "right") - 1
        paths, rows = batch.column(path), []
        for (start, end, name), doc in zip(spans, owner.tolist()):
            first, last = int(texts.offsets[doc]), int(texts.offsets[doc + 1])
            before, after = raw[max(first, min(start - 24, name)):start], raw[end:min(last, end + 24)]
            rows.append({"first_byte": start - first, "n_bytes": end - start}
                        | describe(raw[start:end], before, after, str(paths[doc].as_py() or ""), dictionary))
        kind = pa.struct([("first_byte", pa.int64()), ("n_bytes", pa.int64()), ("label", pa.int32()),
                          *((name, pa.float64()) for name in FEATURES)])
        offsets = np.searchsorted(owner, np.arange(len(texts.offsets)))
        return {"found": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(rows, kind))}

    found = annotate(docs, into, f"found array<struct<{_FINDING.replace(' ', ': ').replace(',: ', ', ')}>>", find, text, keep, [path])
    return found.withColumn(into, F.col(f"{into}.found"))


def train(findings: DataFrame, most: int = 20_000, trees: int = 20) -> RandomForestClassificationModel | None:
    """A forest fitted on at most ``most`` labelled findings of each label, or None without both.

    ``findings`` has the columns of ``FEATURES`` and ``label`` (1 secret, 0 none, NULL unknown).
    """
    order = F.xxhash64(*FEATURES)
    columns = [*FEATURES, F.col("label").cast("double").alias("label")]
    sides = [findings.where(F.col("label") == label).orderBy(order, *FEATURES).limit(most) for label in (0, 1)]
    if any(side.isEmpty() for side in sides):
        return None
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sides[0].union(sides[1]).select(*columns))
    return RandomForestClassifier(numTrees=trees, maxDepth=6, seed=7).fit(rows.select("features", "label"))


def judge(findings: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """``findings`` with ``score``, the forest's probability that each is a secret.

    Without a forest every finding that its format doesn't clear scores 1.
    """
    if forest is None:
        return findings.withColumn("score", F.when(F.col("label") == 0, 0.0).otherwise(1.0))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(findings)
    scored = forest.transform(rows).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*findings.columns, "score")


def secrets(
    docs: DataFrame, dictionary: Collection[bytes] = frozenset(), most: int = 20_000, threshold: float = 0.5,
    key: str = "doc_id", text: str = "text", path: str = "source",
) -> DataFrame:
    """Every candidate of ``docs`` as a row: ``key``, row_hash, first_byte, n_bytes, score, secret.

    The forest learns from the findings that their format settles. row_hash tells rows with the
    same key but another text apart; repeated rows have repeated findings.
    """
    docs = docs.withColumn("_row", F.xxhash64(key, text))
    found = with_candidates(docs, dictionary, text, path, "_candidates", keep=[key, "_row"])
    found = cut_lineage(found.select(key, F.col("_row").alias("row_hash"), F.inline("_candidates")))
    scored = judge(found, train(found, most))
    return scored.select(key, "row_hash", "first_byte", "n_bytes", "score", (F.col("score") >= threshold).alias("secret"))


def redact(docs: DataFrame, found: DataFrame, mark: str = "[SECRET]", key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``mark`` in place of each secret of ``found``, as ``secrets`` returns them.

    Texts without secrets stay as they are. Columns and their order stay too.
    """
    places = found.where("secret").groupBy("row_hash").agg(
        F.array_sort(F.collect_set(F.struct("first_byte", "n_bytes"))).alias("_places"))
    places = places.withColumnRenamed("row_hash", "_row")
    rows = docs.withColumn("_row", F.xxhash64(key, text)).join(places, "_row", "left").withColumn("_bytes", F.col(text).cast("binary"))
    parts = F.expr("""transform(sequence(0, size(_places)), i -> cast(substring(_bytes,
        int(if(i = 0, 0, _places[i - 1].first_byte + _places[i - 1].n_bytes)) + 1,
        int(if(i = size(_places), length(_bytes), get(_places, i).first_byte)
            - if(i = 0, 0, _places[i - 1].first_byte + _places[i - 1].n_bytes))) as string))""")
    clean = F.when(F.col("_places").isNull(), F.col(text)).otherwise(F.array_join(parts, mark))
    return rows.withColumn(text, clean).select(*docs.columns)

"""Near copies by SimHash, found by meeting in the middle.

Two fingerprints that differ in at most ``radius`` bits differ in at most half of that in one of
their halves. Each half is sent out as every value within half of *that* distance, so two such
fingerprints always meet at some value. Fingerprints that meet are compared in full.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.joins import join_counted
from rollcall.llm.annotate import annotate, row_key
from rollcall.llm.components import components, spanning_links
from rollcall.llm.words import joined, split, xxh64
from rollcall.session import cut_lineage, shuffle_partitions

BITS = 64
_LANES = np.uint64(0x0101010101010101)


def fingerprints(column: pa.Array, shingle: int) -> np.ndarray:
    """The SimHash of each text's word shingles; zero where a text has no word.

    A text with fewer words than a shingle is one shingle. Repeated shingles count each time,
    and a bit is set if it is set in more than half of the shingle hashes.
    """
    texts = joined(split(column))
    counts = texts.counts
    n = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    begins = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(begins[-1]) - np.repeat(begins[:-1] - texts.first[:-1], n)
    last = at + np.repeat(np.minimum(counts, shingle), n) - 1
    hashes = xxh64(texts.data, texts.starts[at], texts.ends[last] - texts.starts[at])

    # Eight counters of a byte each share a number; runs of 255 hashes cannot overflow them.
    runs = -(-n // 255)
    first_run = np.concatenate([[0], np.cumsum(runs)])
    cuts = np.arange(first_run[-1]) - np.repeat(first_run[:-1], runs)
    cuts = cuts * 255 + np.repeat(begins[:-1], runs)
    found = np.zeros(len(n), np.uint64)
    if not len(cuts):
        return found
    some = n > 0
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, cuts)
        each = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64)
        total = np.add.reduceat(each, first_run[:-1][some], axis=0)
        for byte in range(8):
            found[some] |= (2 * total[:, byte] > n[some]).astype(np.uint64) << np.uint64(8 * byte + bit)
    return found


def with_fingerprint(
    docs: DataFrame, shingle: int = 4, text: str = "text", into: str = "simhash", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with the SimHash of its text as a 64-bit number in column ``into``.

    NULL and empty texts get zero. An existing column called ``into`` is replaced.
    """

    def find(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        return {"bits": fingerprints(batch.column(text), shingle).view(np.int64)}

    found = annotate(docs, into, "bits long", find, text, keep)
    return found.withColumn(into, F.col(f"{into}.bits"))


def _flips(width: int, most: int) -> list[int]:
    """Every mask over ``width`` bits with at most ``most`` of them set."""
    return [sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(width), n)]


def near_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) between different fingerprints at most ``radius`` bits apart.

    ``prints`` has one column ``simhash`` without repeats. Where many fingerprints are close to
    each other, only links that keep them connected are returned, not every pair.
    """
    half = BITS // 2
    low = F.col("simhash").bitwiseAND(F.lit((1 << half) - 1))
    high = F.shiftrightunsigned("simhash", half)
    balls = F.array(*[
        part.bitwiseXOR(F.lit(mask)) * 2 + side
        for side, part in enumerate((low, high)) for mask in _flips(half, (radius // 2 + 1) // 2)
    ])
    spread = prints.repartition(shuffle_partitions(prints.sparkSession))  # each fingerprint becomes many rows
    meeting = spread.select("simhash", F.explode(balls).alias("meeting"))
    return spanning_links(meeting, "meeting", "simhash", radius)


def groups(prints: DataFrame, radius: int = 4) -> DataFrame:
    """(simhash, group, n): the smallest fingerprint that near copies connect each one with.

    ``prints`` has a column ``simhash``, which may repeat; n says how often.
    """
    prints = cut_lineage(prints.groupBy("simhash").agg(F.count(F.lit(1)).alias("n")))
    found = components(near_links(prints.select("simhash"), radius))
    return cut_lineage(prints.join(found, F.col("simhash") == F.col("node"), "left").select(
        "simhash", F.coalesce("component", "simhash").alias("group"), "n"))


def _with_first(docs: DataFrame, shingle: int, radius: int, key: str, text: str) -> DataFrame:
    """(row, simhash, first): each row's key, as ``row_key`` makes it, and that of its group's first row."""
    prints = docs.select(row_key(key, text).alias("row"), text)
    prints = cut_lineage(with_fingerprint(prints, shingle, text, keep=["row"]))
    # Rows with a key come before those without one.
    smallest = [F.min("id").alias("id"), F.min("row").alias("row")]
    members = prints.select("simhash", "row.*").groupBy("simhash").agg(*smallest)
    members = cut_lineage(members.join(groups(prints, radius), "simhash"))
    first = members.groupBy("group").agg(*smallest, F.count(F.lit(1)).alias("members")).select(
        "group", "members", F.struct("id", F.when(F.col("id").isNull(), F.col("row")).alias("row")).alias("first"))
    firsts = cut_lineage(join_counted(members.select("simhash", "group", "n"), cut_lineage(first), "group", "members"))
    return join_counted(prints, firsts.drop("group"), "simhash", "n")


def near_copies(
    docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(``key``, simhash, component_id): the smallest key that near copies connect a row with.

    Rows with the same fingerprint are near copies, and so are those with at most ``radius``
    differing bits. Rows whose key repeats keep a row each. Rows without a key connect others too;
    component_id is NULL if no row of a group has a key. NULL and empty texts have fingerprint
    zero and are linked like any other.
    """
    found = _with_first(docs, shingle, radius, key, text)
    return found.select(F.col("row.id").alias(key), "simhash", F.col("first.id").alias("component_id"))


def first_of_each(docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest key.

    Of repeated rows one stays. If a key names several texts, they stay or go together. A row
    without a key stays only if no row of its group has one. Columns stay as they are.
    """
    found = _with_first(docs, shingle, radius, key, text)
    kept = found.where(F.col("row") == F.col("first")).select(F.col("row").alias("_row")).distinct()
    rows = docs.withColumn("_row", row_key(key, text)).join(kept, "_row", "left_semi")
    return rows.withColumn("_text", F.xxhash64(text)).dropDuplicates([key, "_text"]).select(*docs.columns)

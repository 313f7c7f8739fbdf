"""Packs documents into training sequences of equal length, best fit first.

Each open bin carries two bitmaps: the sources and the groups of copies it already holds. A piece
goes to the bin it fills best among those that hold neither its source nor a copy of it.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.joins import join_counted
from rollcall.llm import simhash
from rollcall.llm.annotate import annotate
from rollcall.llm.words import joined, prefix_hashes, slice_hashes, split
from rollcall.session import cut_lineage

#: Words that are packed together in one task. Shards of this size leave few bins half full.
SHARD_WORDS = 1 << 20
#: What a piece counts for besides its words, so that very short ones don't crowd a shard.
_PIECE_COST = 32


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """The bin of each piece, for pieces in order; the number of a missing source is -1.

    Open bins stay ordered by what is left of them. The search starts at the tightest bin that
    has room and goes on to the next until one is compatible; if none is, a new bin opens.
    """
    room: list[tuple[int, int]] = []
    held: list[tuple[int, int]] = []
    placed = []
    for length, source, cluster in zip(lengths, sources, clusters):
        source_bit = 1 << source if source >= 0 else 0
        cluster_bit = 1 << cluster
        at = bisect_left(room, (length, -1))
        while at < len(room):
            in_sources, in_clusters = held[room[at][1]]
            if not in_sources & source_bit and not in_clusters & cluster_bit:
                break
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(held)
            held.append((0, 0))
        held[chosen] = held[chosen][0] | source_bit, held[chosen][1] | cluster_bit
        placed.append(chosen)
        if left > length:
            insort(room, (left - length, chosen))
    return placed


def measured(docs: DataFrame, key: str, source: str, text: str = "text") -> DataFrame:
    """(``key``, ``source``, n_words, cluster): sizes, and a number that copies share.

    Texts with the same words in lower case are copies; NULL and empty texts have no words.
    """

    def find(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        texts = joined(split(batch.column(text)))
        same = slice_hashes(prefix_hashes(texts.data), texts.offsets[:-1], texts.offsets[1:])
        return {"n_words": texts.counts.astype(np.int64), "cluster": same.view(np.int64)}

    found = annotate(docs, "_size", "n_words long, cluster long", find, text, keep=[key, source])
    return found.select(key, source, "_size.n_words", "_size.cluster")


def measured_near(
    docs: DataFrame, key: str, source: str, text: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Like ``measured``, but near copies share their cluster too, as ``simhash.near_copies`` finds them."""

    def find(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        column = batch.column(text)
        return {"n_words": split(column).counts.astype(np.int64), "simhash": simhash.fingerprints(column, shingle).view(np.int64)}

    found = annotate(docs, "_size", "n_words long, simhash long", find, text, keep=[key, source])
    found = cut_lineage(found.select(key, source, "_size.*"))
    return join_counted(found, simhash.groups(found, radius), "simhash", "n").select(key, source, "n_words", F.col("group").alias("cluster"))


def pack(sizes: DataFrame, capacity: int = 2048, key: str = "doc_id", source: str = "source") -> DataFrame:
    """(``key``, first_word, n_words, shard, bin, bin_words) for every piece of every document.

    ``sizes`` has columns ``key``, ``source``, ``n_words`` and ``cluster``. Longer documents are
    cut into pieces of ``capacity`` words. No bin holds two pieces of the same source or cluster;
    a NULL source conflicts with none. Documents without words get a piece of no words. Repeated
    rows are packed like other copies. (shard, bin) names a bin, and bin_words says how full it is.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.greatest("n_words", F.lit(1)) - 1, F.lit(capacity).cast("long"))
    pieces = sizes.select(key, source, "cluster", F.col("n_words").alias("_all"), F.explode(starts).alias("first_word"))
    pieces = pieces.withColumn("n_words", F.least(F.lit(capacity), F.col("_all") - F.col("first_word"))).drop("_all")
    pieces = cut_lineage(pieces)
    total = pieces.agg(F.sum(F.col("n_words") + _PIECE_COST)).first()[0] or 0
    shards = -(-total // SHARD_WORDS) or 1
    spread = F.pmod(F.xxhash64(key, "first_word", "cluster", F.spark_partition_id()), F.lit(shards))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_words", key, "first_word"], ascending=[False, True, True], kind="stable")
        numbers = [pd.factorize(rows[c])[0].tolist() for c in (source, "cluster")]
        rows["bin"] = best_fit(rows["n_words"].tolist(), *numbers, capacity)
        rows["bin_words"] = rows.groupby("bin")["n_words"].transform("sum")
        return rows[[key, "first_word", "n_words", "shard", "bin", "bin_words"]]

    kind = sizes.schema[key].dataType.simpleString()
    return pieces.withColumn("shard", spread).groupBy("shard").applyInPandas(
        fill, f"`{key}` {kind}, first_word long, n_words long, shard long, bin long, bin_words long")

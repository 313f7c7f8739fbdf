"""Large sorted arrays that tasks build together and every worker maps into its memory.

The arrays lie in a folder that the driver and all workers can open as files: the session's
checkpoint folder on a mounted file system. A mapped array takes no memory of a worker that the
system could not take back.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.session import fresh_folder, shuffle_partitions

#: Numbers that a task gathers before it sends them on.
HELD = 1 << 21
#: Text that the numbers of one part of an array come from, at most and on average.
BUCKET_BYTES = 1 << 25


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder as a path that workers can open."""
    place = urlparse(fresh_folder(spark, label))
    if place.scheme not in ("", "file"):
        raise ValueError(f"{place.scheme}:// can't be mapped into memory: set spark.checkpoint.dir to a mounted folder")
    os.makedirs(place.path)
    return place.path


def buckets(docs: DataFrame, text: str) -> int:
    """Parts of an array that are built on their own: so many that each is made of few bytes of text."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(2 * shuffle_partitions(docs.sparkSession), -(-size // BUCKET_BYTES))


def bucket_of(keys: np.ndarray, n: int) -> np.ndarray:
    """The part of evenly spread 64-bit keys; higher keys have higher parts."""
    return ((keys >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def packed(values: np.ndarray, ordered: bool = False) -> bytes:
    """Numbers as bytes that compress well: equal places of all numbers side by side."""
    values = values.astype(np.uint64)
    if ordered:
        values = np.diff(values, prepend=np.uint64(0))
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpacked(data: bytes, ordered: bool = False) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    values = np.ascontiguousarray(planes.T).view(np.uint64).ravel()
    return np.cumsum(values, dtype=np.uint64) if ordered else values


def summed(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each distinct key in order, with the sums of its counts; without counts, how often it is there."""
    if not counts:
        keys = np.sort(keys)
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        return keys[new], np.diff(np.append(new, len(keys)))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[new], *(np.add.reduceat(c[order], new) if len(new) else c[:0] for c in counts)


@dataclass(frozen=True)
class Arrays:
    """Arrays in a folder: by name, their length and the type of their numbers."""

    folder: str
    lengths: dict[str, int]
    types: dict[str, str]

    def __getitem__(self, name: str) -> np.ndarray:
        return _mapped(os.path.join(self.folder, name), self.types[name], self.lengths[name])

    def find(self, name: str, keys: np.ndarray) -> np.ndarray:
        """The place of each key in a sorted array, or -1."""
        array = self[name]
        if not len(array):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(array, keys), len(array) - 1)
        return np.where(array[at] == keys, at, -1)

    def has(self, name: str, keys: np.ndarray) -> np.ndarray:
        return self.find(name, keys) >= 0


@lru_cache(maxsize=64)
def _mapped(path: str, kind: str, length: int) -> np.ndarray:
    return np.memmap(path, kind, "r", shape=(length,)) if length else np.zeros(0, kind)


def build(
    blocks: DataFrame, types: dict[str, str], reduce: Callable[[int, pa.Table], dict[str, np.ndarray]], label: str
) -> Arrays:
    """Reduces the rows of each ``bucket`` to a part of each named array and joins the parts in order.

    A part is written under a name of its own and then renamed, and marked as done when it is in its
    final place, before it is removed. So a task that runs twice does no harm, and a part that is
    missing, because workers don't share the folder, is an error.
    """
    spark = blocks.sparkSession
    folder = shared_folder(spark, label)

    def write(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        parts = reduce(bucket, table)
        for name, values in parts.items():
            path = os.path.join(folder, f"{name}-{bucket}")
            own = f"{path}-{os.getpid()}-{id(values)}"
            values.astype(types[name]).tofile(own)
            os.replace(own, path)
        return pa.table({"bucket": pa.array([bucket] * len(parts), pa.int32()), "name": list(parts),
                         "n": pa.array([len(v) for v in parts.values()], pa.int64())})

    found = blocks.groupBy("bucket").applyInArrow(write, "bucket int, name string, n long").collect()
    lengths, moves = dict.fromkeys(types, 0), []
    for row in sorted(found):
        if row.n:
            moves.append((row.name, row.bucket, lengths[row.name], row.n))
            lengths[row.name] += row.n
    for name, n in lengths.items():
        with open(os.path.join(folder, name), "wb") as file:
            file.truncate(n * np.dtype(types[name]).itemsize)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part = os.path.join(folder, f"{row['name']}-{row['bucket']}")
                if not os.path.exists(f"{part}-done"):
                    values = np.fromfile(part, types[row["name"]])
                    with open(os.path.join(folder, row["name"]), "r+b") as file:
                        file.seek(row["at"] * values.itemsize)
                        file.write(values.tobytes())
                        file.flush()
                        os.fsync(file.fileno())
                    open(f"{part}-done", "wb").close()
                if os.path.exists(part):
                    os.remove(part)
            yield batch.select(["bucket"])

    if moves:
        rows = spark.createDataFrame(moves, "name string, bucket int, at long, n long")
        rows.repartition(min(len(moves), shuffle_partitions(spark))).mapInArrow(move, "bucket int").count()
    return Arrays(folder, lengths, types)

"""Vectors as short codes: each is cut into parts, and each part is named by the nearest codebook entry.

The nearest entry is found by Orchard's search. Every entry has a list of the others by distance. From
a part's best entry so far, its list is read until a better one turns up, whose list is read next. An
entry more than twice as far from the best one as the part is can't be nearer, so the search ends there.

All arithmetic is on whole numbers, so codebooks and codes are the same however rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Components are multiples of 1/256; those beyond this size, in such units, count as this size.
SCALE = 256
LARGEST = 1 << 26


@dataclass(frozen=True)
class Codebooks:
    """``entries[p, i]`` is entry ``i`` for part ``p`` of a vector."""

    entries: np.ndarray

    @cached_property
    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """For each part and entry, all its entries by squared distance from it, and those distances."""
        apart = ((self.entries[:, :, None] - self.entries[:, None]) ** 2).sum(3)
        order = np.argsort(apart, axis=2, kind="stable")
        return order, np.take_along_axis(apart, order, 2)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry nearest to each part of each vector and its squared distance; ties go to the lower index."""
        n_parts, size, width = self.entries.shape
        parts = vectors.reshape(-1, width)
        book = np.tile(np.arange(n_parts), len(vectors))
        order, apart = self._neighbours
        best = np.zeros(len(parts), np.int64)
        distance = ((parts - self.entries[book, 0]) ** 2).sum(1)
        visited = np.zeros((len(parts), size), bool)
        visited[:, 0] = True
        live, at = np.arange(len(parts)), np.zeros(len(parts), np.int64)
        while len(live):
            going = at[live] < size
            live = live[going]
            going = apart[book[live], best[live], at[live]] <= 4 * distance[live]
            live = live[going]
            entry = order[book[live], best[live], at[live]]
            at[live] += 1
            new = ~visited[live, entry]
            some, entry = live[new], entry[new]
            visited[some, entry] = True
            found = ((parts[some] - self.entries[book[some], entry]) ** 2).sum(1)
            better = (found < distance[some]) | ((found == distance[some]) & (entry < best[some]))
            some = some[better]
            best[some], distance[some], at[some] = entry[better], found[better], 0
        return best.reshape(-1, n_parts), distance.reshape(-1, n_parts)

    def digest(self) -> str:
        """The SHA-256 of all numbers by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _whole(vector: str) -> tuple[Column, Column]:
    """A vector's components as whole numbers, and whether all of them are there and finite."""
    limit = F.lit(float(LARGEST))
    numbers = F.transform(vector, lambda x: F.floor(F.greatest(-limit, F.least(limit, x.cast("double") * SCALE))))
    return numbers, F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def _kept(vectors: DataFrame, vector: str, width: int) -> DataFrame:
    numbers, finite = _whole(vector)
    return vectors.where(finite & (F.size(vector) == width)).withColumn(vector, numbers)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def learn(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 16, size: int = 64, rounds: int = 2) -> Codebooks | None:
    """Codebooks of ``size`` entries, which begin as the vectors with the smallest keys.

    In each round every vector takes part: each entry becomes the mean, rounded down, of the parts
    that it is nearest to, and stays if there are none. Rows that ``with_codes`` leaves out teach
    nothing. None if no vector is left, or if it can't be cut into ``parts`` equal parts.
    """
    numbers, finite = _whole(vector)
    first = vectors.where(finite & (F.size(vector) > 0)).select(F.col(key).alias("key"), numbers.alias("v"))
    first = first.orderBy(F.col("key").asc_nulls_last(), "v").limit(1).collect()
    if not first or len(first[0].v) % parts:
        return None
    width = len(first[0].v)
    kept = _kept(vectors.select(key, vector), vector, width).select(F.col(key).alias("key"), F.col(vector).alias("v"))
    seeds = np.array([row.v for row in kept.orderBy(F.col("key").asc_nulls_last(), "v").limit(size).collect()], np.int64)
    books = Codebooks(seeds.reshape(len(seeds), parts, -1).transpose(1, 0, 2))
    for _ in range(rounds):
        books = _moved(kept.select("v"), books)
    return books


def _moved(kept: DataFrame, books: Codebooks) -> Codebooks:
    """The codebooks after one round. A task sends one sum for each number of the codebooks, whatever its rows."""
    n_parts, size, width = books.entries.shape

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_parts * size, width + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0))
            cells = (books.nearest(vectors)[0] + np.arange(n_parts) * size).ravel()
            order = np.argsort(cells, kind="stable")
            used, begins = np.unique(cells[order], return_index=True)
            if len(used):
                parts = np.column_stack([np.ones(len(cells), np.int64), vectors.reshape(-1, width)])
                total[used] += np.add.reduceat(parts[order], begins)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "n"])

    rows = kept.mapInArrow(sums, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(n_parts * size * (width + 1), np.int64)
    for at, n in rows:
        total[at] = n
    total = total.reshape(n_parts, size, width + 1)
    count = total[:, :, :1]
    return Codebooks(np.where(count > 0, total[:, :, 1:] // np.maximum(count, 1), books.entries))


def with_codes(vectors: DataFrame, books: Codebooks, vector: str = "embedding", into: str = "code", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (by default all but ``vector``) and a struct ``into``: code, error.

    code is two hexadecimal digits for each part, error the squared distance between the vector and
    what the code stands for. Left out are NULL vectors, those with a NULL or infinite component and
    those of another length than the codebooks. An existing column ``into`` is replaced.
    """
    keep = [c for c in (vectors.columns if keep is None else keep) if c not in (into, vector)]
    rows = _kept(vectors.select(*keep, vector), vector, books.entries.shape[0] * books.entries.shape[2])
    kinds = [to_arrow_type(rows.schema[c].dataType) for c in keep]
    struct = pa.struct([("code", pa.string()), ("error", pa.int64())])

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = books.nearest(_matrix(batch.column(vector)))
            codes = [row.tobytes().hex() for row in best.astype(np.uint8)]
            found = pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(distance.sum(1))], fields=list(struct))
            yield pa.RecordBatch.from_arrays([*(batch.column(c).cast(kind) for c, kind in zip(keep, kinds)), found], [*keep, into])

    fields = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep]
    return rows.mapInArrow(work, ", ".join([*fields, f"`{into}` struct<code: string, error: bigint>"]))

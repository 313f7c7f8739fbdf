"""Updates of a snapshot: files beside its tables that add rows and name removed ones.

A snapshot's own tables are never rewritten. A job writes the rows that it adds, the ids of the rows
that it removes and the rows that it refuses into a folder of its own. Then it enters the folder in
the snapshot's list of updates, which is one small file and so is there whole or not at all. Readers
see an update only from then on, with all of its tables at once; what a failed job left is never read.

A changed row is a removed one and an added one with the same id. ``save_snapshot`` writes a snapshot
with all updates worked in. A new snapshot may also continue another one without copying it.

Ids follow the largest one in use, so one job at a time updates a snapshot. Jobs and streams of one
process take turns by themselves.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from rollcall.functions.joins import SMALL_BYTES, expected_bytes, may_broadcast
from rollcall.session import fresh_folder

#: Column of added rows and removed ids: the number of their update.
NUMBER = "update_number"
_LIST = f"{NUMBER} int, continues string, folder string, source string, added array<string>, removed array<string>"

#: Removed ids are sent to every task as bitmaps, up to this many. Each takes 4 kB and covers 32,768 neighbouring ids.
BITMAPS = 16_384

#: Held while a job of this process works out and writes an update.
turn = threading.RLock()


def read_files(spark: SparkSession, paths: list[str], schema: StructType | str | None, fmt: str = "parquet") -> DataFrame | None:
    """The rows in all of ``paths``, or None if one of them doesn't exist or has no files."""
    reader = spark.read.format(fmt)
    try:
        return (reader.schema(schema) if schema else reader).load(paths)
    except AnalysisException as err:
        absent = ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA")  # the last: a folder without files
        if not any(sign in str(err) for sign in absent):
            raise
        return None


@dataclass(frozen=True)
class Update:
    """A finished update: the job's ``source`` of rows, and the tables that it added to and removed from."""

    number: int
    folder: str
    source: str
    added: frozenset[str]
    removed: frozenset[str]


@dataclass(frozen=True)
class History:
    """The folder with a snapshot's own tables, and its updates in order."""

    tables: str
    updates: tuple[Update, ...] = ()
    number: int = 0

    def added(self, name: str, source: str | None = None) -> list[str]:
        return [f"{u.folder}/{name}.parquet" for u in self.updates if name in u.added and source in (None, u.source)]

    def removed(self, name: str) -> list[str]:
        return [f"{u.folder}/{name}_removed.parquet" for u in self.updates if name in u.removed]


def history(spark: SparkSession, location: str) -> History:
    """What makes up the snapshot at ``location`` at this moment."""
    location = location.rstrip("/")
    entries = read_files(spark, [f"{location}/updates.parquet"], _LIST)
    if entries is None:
        return History(location)
    found = History(location)
    for entry in sorted(entries.collect(), key=lambda e: (e[NUMBER], e.folder or "")):
        if entry.continues:
            older = history(spark, entry.continues)
            found = History(older.tables, tuple(u for u in older.updates if u.number <= entry[NUMBER]), entry[NUMBER])
        else:
            update = Update(entry[NUMBER], f"{location}/{entry.folder}", entry.source, frozenset(entry.added), frozenset(entry.removed))
            found = History(found.tables, (*found.updates, update), entry[NUMBER])
    return found


def _enter(
    spark: SparkSession, location: str, number: int, continues: str | None = None, folder: str | None = None,
    source: str | None = None, added: Sequence[str] = (), removed: Sequence[str] = (),
) -> None:
    """Adds one line to a snapshot's list of updates."""
    values = [number, continues, folder, source, F.array(*map(F.lit, added)), F.array(*map(F.lit, removed))]
    kinds = [column.split() for column in _LIST.split(", ")]
    line = spark.range(0, 1, 1, 1).select([F.lit(value).cast(kind).alias(name) for value, (name, kind) in zip(values, kinds)])
    line.write.mode("append").parquet(f"{location.rstrip('/')}/updates.parquet")


def continued(spark: SparkSession, location: str, label: str, folder: str | None = None) -> str:
    """A new snapshot in ``folder`` that starts as the one at ``location`` is now, without a copy of it.

    Later updates of either don't show in the other. The old folder must stay where it is. Without
    ``folder`` a fresh one is made; one that already continues a snapshot is left as it is.
    """
    folder = folder or fresh_folder(spark, label)
    if read_files(spark, [f"{folder.rstrip('/')}/updates.parquet"], _LIST) is None:
        _enter(spark, folder, history(spark, location).number, location)
    return folder


def _remaining(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows whose id no later update names in ``gone``.

    Where very many rows were removed, bitmaps of their ids are sent to the table, whose rows then stay where
    they are. Only if the ids lie so far apart that this takes too many bitmaps, the whole table is shuffled.
    """
    older = F.coalesce(F.col(NUMBER), F.lit(0)) < F.col("__removed")
    if expected_bytes(gone) > SMALL_BYTES and may_broadcast(gone):
        placed = gone.withColumn("__bitmap", F.bitmap_bucket_number("__id"))
        if placed.select("__removed", "__bitmap").distinct().limit(BITMAPS + 1).count() <= BITMAPS:
            bitmaps = placed.repartition("__bitmap").groupBy("__removed", "__bitmap").agg(
                F.bitmap_construct_agg(F.bitmap_bit_position("__id")).alias("__bits"))
            place = F.bitmap_bit_position("id").cast("int")
            byte = F.conv(F.hex(F.substring("__bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
            named = F.getbit(byte, place.bitwiseAND(7)) == 1
            return rows.join(F.broadcast(bitmaps), (F.bitmap_bucket_number("id") == F.col("__bitmap")) & older & named, "left_anti")
    return rows.join(gone, (F.col("id") == F.col("__id")) & older, "left_anti")


def with_updates(spark: SparkSession, past: History, name: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """A table of a snapshot with its updates worked in; it is empty if it has no files."""
    own, added, removed = f"{past.tables}/{name}.{fmt}", past.added(name), past.removed(name)
    columns = schema.fieldNames()
    schema = StructType([*schema.fields, StructField(NUMBER, IntegerType())]) if removed else schema
    if fmt == "parquet":
        rows = read_files(spark, [own, *added], schema)
        if rows is None and added:
            rows = read_files(spark, added, schema)
    else:
        rows, more = read_files(spark, [own], schema, fmt), read_files(spark, added, schema) if added else None
        rows = rows.unionByName(more) if rows is not None and more is not None else more if rows is None else rows
    if rows is None:
        return spark.createDataFrame([], schema).select(columns)
    if removed:
        gone = spark.read.schema(f"id long, {NUMBER} int").parquet(*removed).select(
            F.col("id").alias("__id"), F.col(NUMBER).alias("__removed"))
        rows = _remaining(rows, gone)
    return rows.select(columns)


def update_rows(spark: SparkSession, past: History, name: str, source: str | None = None) -> DataFrame | None:
    """Rows that updates added to a table or a report, with all columns that the job gave them.

    ``source`` leaves only the updates with rows from there. None if there are no such updates.
    """
    paths = past.added(name, source)
    return spark.read.parquet(*paths) if paths else None


def write_update(
    spark: SparkSession, location: str, past: History, source: str, added: dict[str, DataFrame],
    removed: dict[str, DataFrame] | None = None,
) -> History:
    """Adds rows to the snapshot at ``location`` and removes others by id; returns its new history.

    ``past`` is the history that the rows were worked out from. ``added`` may hold reports, such as
    refused rows, beside the tables, and rows may have more columns than their table. Removed are
    only rows that the tables or older updates hold. Without anything to add or remove, nothing
    is entered.
    """
    number, location = past.number + 1, location.rstrip("/")
    folder = f"updates/{number:06d}-{uuid.uuid4().hex}"

    def write(name: str, rows: DataFrame) -> bool:
        path = f"{location}/{folder}/{name}.parquet"
        rows.withColumn(NUMBER, F.lit(number)).write.parquet(path)
        return not spark.read.schema(f"{NUMBER} int").parquet(path).isEmpty()

    some = [name for name, rows in added.items() if write(name, rows)]
    gone = [name for name, ids in (removed or {}).items() if write(f"{name}_removed", ids.select("id"))]
    if not some and not gone:
        return past
    _enter(spark, location, number, None, folder, source, some, gone)
    update = Update(number, f"{location}/{folder}", source, frozenset(some), frozenset(gone))
    return History(past.tables, (*past.updates, update), number)

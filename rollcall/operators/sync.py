"""Keyed copies between snapshots: upsert by id, whole-snapshot sync and id high-water marks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.schema import SCHEMAS, WRITE_ORDER, Tables


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the one with the highest ``order`` (arrival ``seq``).

    The winner is found with a max-by aggregate over a struct, combined map-side, so a key
    repeated many times is never gathered into one list.
    """
    others = [c for c in df.columns if c != key]
    packed = F.struct(F.col(order).alias("__o"), *[F.col(c) for c in others])
    best = df.groupBy(key).agg(F.max(packed).alias("__best"))
    return best.select(key, *[F.col("__best")[c].alias(c) for c in others])


def upsert_by_id(target: DataFrame, source: DataFrame, key: str = "id") -> DataFrame:
    """Inserts source rows with new ids and overwrites matching ones, NULLs included.

    A target row whose id is not in the source is kept as it is, and target columns that the
    source lacks survive (NULL for inserted ids). Nothing is deleted. Source ids must be
    unique; see ``latest_per_key``.

    The merge is an anti join (target rows the source leaves alone) plus a left join (source
    rows with the target-only columns looked up), so a small batch is broadcast into a scan
    of the table instead of shuffling the whole table through a full outer join.
    """
    target_only = [c for c in target.columns if c != key and c not in source.columns]
    untouched = target.join(source.select(key), key, "left_anti")
    lookup = target.select(key, *target_only)
    written = source.join(lookup, key, "left") if target_only else source
    written = written.select(*[
        (F.col(c) if c in written.columns else F.lit(None)).cast(target.schema[c].dataType).alias(c)
        for c in target.columns
    ])
    return untouched.unionByName(written)


def id_high_water(t: Tables, tables: list[str] | None = None) -> DataFrame:
    """Per table, the largest id in use (1 when empty) and the next id, one above it."""
    parts = [
        t.get(name).agg(F.coalesce(F.max("id"), F.lit(1)).cast("long").alias("high_water")).select(
            F.lit(name).alias("table_name"), "high_water", (F.col("high_water") + 1).alias("next_id")
        )
        for name in tables or list(SCHEMAS)
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


@dataclass(frozen=True)
class Synced:
    tables: Tables
    copied: list[str]


def sync_tables(target: Tables, source: Tables) -> Synced:
    """Upserts every non-empty source table into the target by id, parents first.

    An empty source table is skipped and leaves its target table as it was.
    """
    changed = {}
    copied = []
    for name in WRITE_ORDER:
        src = source.get(name)
        if src.isEmpty():
            continue
        changed[name] = upsert_by_id(target.get(name), src)
        copied.append(name)
    return Synced(target.with_tables(**changed), copied)


def sync_report(source: Tables, result: Tables) -> DataFrame:
    """Per table: source rows, rows in the target afterwards and the next free id there.

    Source and result ids of a table are tagged and counted in one aggregate.
    """
    parts = []
    for name in WRITE_ORDER:
        tagged = source.get(name).select(F.lit(True).alias("__src"), "id").unionByName(
            result.get(name).select(F.lit(False).alias("__src"), "id")
        )
        parts.append(
            tagged.agg(
                F.count(F.when(F.col("__src"), 1)).cast("long").alias("source_rows"),
                F.count(F.when(~F.col("__src"), 1)).cast("long").alias("result_rows"),
                (F.coalesce(F.max(F.when(~F.col("__src"), F.col("id"))), F.lit(1)) + 1).cast("long").alias("next_id"),
            ).select(F.lit(name).alias("table_name"), "source_rows", "result_rows", "next_id")
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def snapshot_changes(earlier: Tables, later: Tables) -> DataFrame:
    """Every row that was added, removed or changed between two snapshots, with the columns that differ.

    Rows match by id within their table. NULL equals NULL but not ''; text compares exactly. Each table
    is joined once, and rows that are equal in all columns are left out.
    """
    parts = []
    for name in WRITE_ORDER:
        columns = sorted(c for c in SCHEMAS[name].fieldNames() if c != "id")
        old, new = (t.get(name).select("id", F.struct(*columns).alias(side)) for t, side in ((earlier, "old"), (later, "new")))
        differing = F.array_compact(F.array(*[
            F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
        both = F.col("old").isNotNull() & F.col("new").isNotNull()
        rows = old.join(new, "id", "full_outer").select(
            F.lit(name).alias("table_name"), F.col("id").alias("row_id"),
            F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed").alias("change"),
            F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
        parts.append(rows.where((F.col("change") != "changed") | (F.size("changed_columns") > 0)))
    return reduce(lambda a, b: a.unionByName(b), parts)

"""Joins of rows with the parents that they name, where many rows name the same one or none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that the rows of one parent, or those without a parent, are spread over.
SPREAD = 32

#: Parents are sent to every task up to this estimated size, or else up to this many rows.
SMALL_BYTES = 10 << 20
SMALL_ROWS = 100_000


#: Rows of a task where a whole table is grouped by a key.
TASK_ROWS = 500_000


def expected_bytes(df: DataFrame) -> int:
    """The size of ``df`` that Spark expects from the files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def may_broadcast(df: DataFrame) -> bool:
    """False in a session that turns broadcasts off."""
    return not df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def is_small(parents: DataFrame) -> bool:
    """True if every task can hold all of ``parents``.

    The size is what Spark expects from the files. Only where that is too much, rows are counted,
    and no more of them than the limit. Nothing is small in a session that turns broadcasts off.
    """
    if not may_broadcast(parents):
        return False
    return expected_bytes(parents) <= SMALL_BYTES or parents.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS


def join_parent(rows: DataFrame, parents: DataFrame, key: str, row_id: str, how: str = "inner") -> DataFrame:
    """Joins on ``key`` so that a popular parent, or the many rows without one, never meet in one task.

    Few parents are sent to every task, and no row moves. More of them are repeated, once for each
    share of their rows, and both sides are shuffled. ``parents`` should be the smaller side.
    """
    if is_small(parents):
        return rows.join(F.broadcast(parents), key, how)
    shares = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long")))
    share = F.pmod(F.xxhash64(row_id), F.lit(SPREAD).cast("long"))
    return rows.withColumn("__share", share).join(parents.withColumn("__share", shares), [key, "__share"], how).drop("__share")


def brought_together(rows: DataFrame, key: list[str]) -> DataFrame:
    """The rows with all of one key in one task. A larger table gets more tasks, not larger ones."""
    return rows.repartition(rows.count() // TASK_ROWS + 1, *key)


def rows_of(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is among ``keys``. Few keys are sent to the rows, which then stay where they are."""
    return rows.join(F.broadcast(keys) if is_small(keys) else keys, key, "left_semi")


def join_counted(rows: DataFrame, parents: DataFrame, key: str, count: str) -> DataFrame:
    """Joins rows with parents that say in ``count`` how many rows each has, however uneven that is.

    Parents with very many rows, of which there can be 10,000 at most, are sent to every task. Only
    the others' rows are shuffled. ``count`` isn't kept.
    """
    total = parents.agg(F.sum(count)).first()[0] or 0
    popular = F.col(count) > max(1000, total // 10_000)
    few = F.broadcast(parents.where(popular).drop(count))
    rest = rows.join(F.broadcast(parents.where(popular).select(key)), key, "left_anti")
    return rows.join(few, key).unionByName(rest.join(parents.where(~popular).drop(count), key))

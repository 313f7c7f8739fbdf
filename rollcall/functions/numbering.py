"""1-based positions in an ordered result, without sending a whole table or group to one task.

A plain ``row_number()`` window with no partition moves every row into a single task, and a
window partitioned by a hot key (one event can hold a large share of all attendance) does the
same for that key. Instead the rows are range-partitioned on the full sort key, so that a hot
group is spread over many tasks, numbered inside each partition, and shifted by the sizes of
the partitions before them. Only per-partition (or per partition-and-group) counts are
aggregated. Spark picks the join of the latter by their measured size.

Where the sizes of the groups are known, only those too large for a task take that way. A window
numbers all others after a single shuffle, or none if the rows of a group are together already.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.session import cut_lineage

_PART = "__part"
_IDX = "__idx"
_N = "__n"
_FIRST = "__first"
_BEFORE = "__before"
_TOTAL = "__total"

#: Rows of a group that one task may number.
GROUP_ROWS = 500_000


def _sort_key(c: str | Column) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def with_position(
    df: DataFrame,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    name: str = "position",
    total: str | None = None,
    partitions: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Adds ``name``, the 1-based place of each row in ``order_by`` within its ``partition_by``
    group (or the whole result), and optionally ``total``, the number of rows of that group.

    ``order_by`` must make the order total (end it with a unique column) so that positions
    are reproducible. String columns sort ascending with NULL first; pass Column sort
    expressions for anything else. The returned rows come out in position order.

    ``sizes`` tells how many rows each group has at most, in the column ``count`` beside those of
    ``partition_by``. It saves passes over ``df``; the rows then come out in no certain order.
    """
    groups = list(partition_by)
    if sizes is not None:
        return _by_size(df, order_by, groups, name, total, partitions, sizes)
    keys = [F.col(g).asc_nulls_first() for g in groups] + [_sort_key(c) for c in order_by]
    columns = df.columns
    # Without an explicit count, adaptive execution may merge neighbouring small ranges; the
    # partition ids below are taken after that and saved, so merging keeps them consistent.
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ranged = (
        ranged
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(
            _IDX,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33),
        )
    )
    # Fixes range bounds and in-partition order once, so counts and numbers agree even if
    # partitions are recomputed after an executor is lost.
    ranged = cut_lineage(ranged)

    if not groups:
        sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_N))
        earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
        whole = Window.partitionBy(F.lit(0))
        # One row per partition: bounded by the partition count, so it is safe to broadcast.
        offsets = sizes.select(
            _PART,
            F.coalesce(F.sum(_N).over(earlier), F.lit(0)).alias(_BEFORE),
            F.sum(_N).over(whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(_TOTAL),
        )
        out = ranged.join(F.broadcast(offsets), _PART)
        selected = [F.col(c) for c in columns] + [(F.col(_BEFORE) + F.col(_IDX) + 1).alias(name)]
        if total:
            selected.append(F.col(_TOTAL).alias(total))
        return out.select(*selected)

    pieces = ranged.groupBy(_PART, *groups).agg(
        F.count(F.lit(1)).alias(_N), F.min(_IDX).alias(_FIRST)
    )
    by_group = Window.partitionBy(*groups)
    pieces = pieces.select(
        _PART,
        *groups,
        _FIRST,
        F.coalesce(
            F.sum(_N).over(by_group.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_BEFORE),
        F.sum(_N).over(by_group).alias(_TOTAL),
    )
    pieces = cut_lineage(pieces)
    renamed = pieces.select(
        F.col(_PART).alias("__p_part"),
        *[F.col(g).alias(f"__p_{g}") for g in groups],
        _FIRST, _BEFORE, _TOTAL,
    )
    cond = reduce(
        lambda a, b: a & b,
        [ranged[_PART] == renamed["__p_part"]]
        + [ranged[g].eqNullSafe(renamed[f"__p_{g}"]) for g in groups],
    )
    out = ranged.join(renamed, cond, "inner")
    selected = [ranged[c] for c in columns] + [
        (F.col(_BEFORE) + F.col(_IDX) - F.col(_FIRST) + 1).alias(name)
    ]
    if total:
        selected.append(F.col(_TOTAL).alias(total))
    return out.select(*selected)


def _by_size(
    df: DataFrame, order_by: Sequence[str | Column], groups: list[str], name: str, total: str | None,
    partitions: int | None, sizes: DataFrame,
) -> DataFrame:
    """``with_position`` for groups of known sizes."""
    large = cut_lineage(sizes.filter(F.col("count") > GROUP_ROWS).select(*[F.col(g).alias(f"__l_{g}") for g in groups]))
    split = not large.isEmpty()
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"__l_{g}")) for g in groups])
    rows = df.join(F.broadcast(large), same, "left_anti") if split else df
    group = Window.partitionBy(*groups)
    rows = rows.withColumn(name, F.row_number().over(group.orderBy(*[_sort_key(c) for c in order_by])).cast("long"))
    if total:
        rows = rows.withColumn(total, F.count(F.lit(1)).over(group))
    if not split:
        return rows
    return rows.unionByName(with_position(df.join(F.broadcast(large), same, "left_semi"), order_by, groups, name, total, partitions))


def high_water(df: DataFrame, column: str = "id", empty: int = 1) -> int:
    """The largest value of ``column`` (``empty`` when there is none, so that the first id is 2), read by one aggregate."""
    value = df.agg(F.max(column)).first()[0]
    return empty if value is None else int(value)


def assign_ids(df: DataFrame, after: int, order_by: Sequence[str | Column], name: str = "id") -> DataFrame:
    """Gives rows consecutive ids ``after + 1``, ``after + 2``, ... in ``order_by`` order.

    ``after`` is the table's high-water mark, so child rows built in the same batch can use
    the new ids. ``order_by`` must be total (for batches, the arrival ``seq``).
    """
    numbered = with_position(df, order_by, name="__rank")
    return numbered.withColumn(name, F.col("__rank") + F.lit(after).cast("long")).drop("__rank")

"""Links between near copies, and the groups that they connect, at any size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import cut_lineage

#: Links that a task holds before it reduces them to those that keep their ends connected.
_HELD_LINKS = 1 << 20


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same values: each value with the smallest it can reach."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[:len(a)], at[len(a):]
    label = np.arange(len(values))
    while True:
        before = label.copy()
        np.minimum.at(label, left, label[right])
        np.minimum.at(label, right, label[left])
        label = label[label]
        if np.array_equal(before, label):
            break
    moved = np.flatnonzero(label != np.arange(len(label)))
    return values[moved], values[label[moved]]


def _close(groups: np.ndarray, values: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Connecting links between values of equal group that differ in at most ``most`` bits."""
    links = [(values[:0], values[:0])]
    held, step, at = 0, 1, np.arange(len(groups) - 1)
    while len(at):
        at = at[at + step < len(groups)]
        at = at[groups[at] == groups[at + step]]
        differ = np.bitwise_count((values[at] ^ values[at + step]).view(np.uint64))
        near = at[(differ > 0) & (differ <= most)]
        links.append((values[near], values[near + step]))
        held += len(near)
        if held > _HELD_LINKS:
            links = [spanning(*map(np.concatenate, zip(*links)))]
            held = 0
        step += 1
    return spanning(*map(np.concatenate, zip(*links)))


def spanning_links(meeting: DataFrame, group: str, value: str, radius: int) -> DataFrame:
    """Links (a, b) between values that share a group and differ in at most ``radius`` bits.

    A task reads its groups in order and holds one group of numbers at a time. It returns fewer
    links than a group has members, whatever the number of close pairs.
    """

    def work(batches):
        groups, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            groups = np.concatenate([groups, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy()])
            whole = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
            if whole:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, _close(groups[:whole], values[:whole], radius))), ["a", "b"])
                groups, values = groups[whole:], values[whole:]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, _close(groups, values, radius))), ["a", "b"])

    ordered = meeting.select(group, value).repartition(group).sortWithinPartitions(group)
    return ordered.mapInArrow(work, "a long, b long").distinct()


def _contracted(links: DataFrame) -> DataFrame:
    """Fewer links with the same components: a task reduces each million of them to a forest."""
    links = cut_lineage(links.where("a != b").select("a", "b").distinct())
    parts = -(-links.count() // _HELD_LINKS)

    def work(batches):
        held = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        held += [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, spanning(*map(np.concatenate, zip(*held))))), ["a", "b"])

    return links.repartition(max(parts, 1)).mapInArrow(work, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that links (a, b) connect each node with.

    Every round each node takes the smallest label among its neighbours and then that label's
    own label, so long chains need few rounds. Links and labels stay in Spark's tables.
    """
    links = _contracted(links)
    both = cut_lineage(links.union(links.select("b", "a")).distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component")))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        closer = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("via"))
        own = labels.select(F.col("node").alias("via"), "component")
        moved = cut_lineage(closer.join(own, "via").select("node", "before", "component"))
        if moved.where("component != before").isEmpty():
            return labels
        labels = moved.select("node", "component")

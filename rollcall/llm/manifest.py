"""A dataset's manifest: a tree of digests that proves of every row that it is unchanged.

Rows are leaves. Each tree's leaves are hashed in runs of 16, and so are the results, until one
digest is left; the trees' digests are hashed likewise to the root. What is stored is a record of
the children's digests for each digest. Proofs come from walking down those records.

A leaf's way down is its rank written in base 16: each digit chooses a child, and the others are
what the proof needs. Leaves with the same leading digits share their way until it parts, so the
whole dataset takes one walk, and no record is asked for more than once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.numbering import with_position
from rollcall.session import cut_lineage

#: Digests that are hashed together.
RUN = 16

_STEP = "struct<before: string, after: string>"


def row_digest(*values: Column) -> Column:
    """The SHA-256 of some values: each its size in bytes, a colon and its text, or - for NULL."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _step(children: Column, digit: Column) -> Column:
    """The digests before and after the chosen child, each side as one text."""
    return F.struct(_joined(F.slice(children, F.lit(1), digit)).alias("before"),
                    _joined(F.slice(children, digit + 2, F.lit(RUN))).alias("after"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """(tree, place, size, digest, children) of every level above the leaves, lowest first.

    ``leaves`` has (tree, place from 0, size, digest); size is the number of nodes in the tree's
    level. A tree ends at the level where it has one node.
    """
    most = leaves.agg(F.max("size")).first()[0] or 0
    levels, below = [], leaves
    while most > 1:
        runs = below.where("size > 1").groupBy("tree", F.expr(f"place div {RUN}").alias("place"), F.expr(f"(size + {RUN - 1}) div {RUN}").alias("size"))
        runs = runs.agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("run"))
        children = F.transform("run", lambda child: child["digest"])
        below = cut_lineage(runs.select("tree", "place", "size", F.sha2(_joined(children), 256).alias("digest"), children.alias("children")))
        levels.append(below)
        most = -(-most // RUN)
    return levels


def _tops(nodes: DataFrame) -> DataFrame:
    return nodes.where("size = 1").select("tree", "digest")


def _down(nodes: DataFrame, records: DataFrame) -> DataFrame:
    """The children of ``nodes`` (tree, place, digest, path), found by digest, with their own paths."""
    met = nodes.join(records.select("digest", "children").dropDuplicates(["digest"]), "digest")
    each = met.select("tree", "path", "place", "children", F.posexplode("children").alias("digit", "child"))
    return each.select("tree", (F.col("place") * RUN + F.col("digit")).alias("place"), F.col("child").alias("digest"),
                       F.concat("path", F.array(_step(F.col("children"), F.col("digit")))).alias("path"))


def _walk(tops: DataFrame, leaves: DataFrame, levels: list[DataFrame], stop: int) -> DataFrame:
    """(tree, place, digest, path) of every node of level ``stop`` (0: the leaves), by walks from the trees' tops.

    ``tops`` has (tree, path): how each tree's top is reached. path holds the steps from there down.
    Trees that end below ``stop`` are left out.
    """
    nodes = None
    for height in range(len(levels), stop - 1, -1):
        level = levels[height - 1] if height else leaves
        begun = _tops(level).join(tops, "tree").select("tree", F.lit(0).cast("long").alias("place"), "digest", "path")
        nodes = begun if nodes is None else _down(nodes, levels[height]).unionByName(begun)
    return nodes


@dataclass(frozen=True)
class Manifest:
    """What is stored of a dataset.

    root is None for one without rows. ``leaves`` has every row's ``tree``, ``place``, ``leaf`` and
    kept columns, ``subroots`` every tree's digest, ``records`` the children of every digest.
    """

    root: str | None
    leaves: DataFrame
    subroots: DataFrame
    records: DataFrame
    levels: list[DataFrame]
    upper: list[DataFrame]


def build(rows: DataFrame, tree: str, order: str, leaf: str = "leaf") -> Manifest:
    """The manifest of ``rows``, which have a digest in column ``leaf`` (see ``row_digest``).

    There is one tree for each value of column ``tree``, NULL included, and its leaves ascend by
    column ``order``, NULL first; rows that tie ascend by digest. Trees ascend by their value, NULL
    first. Other columns are kept. A tree of any size is numbered and hashed by many tasks.
    """
    kept = [c for c in rows.columns if c not in (tree, leaf)]
    rows = cut_lineage(rows.select(F.struct(F.col(tree).alias("value")).alias("tree"), F.col(leaf).alias("digest"), F.struct(*kept).alias("row")))
    placed = rows.select("tree", "digest", "row", F.col("row")[order].alias("order"))
    placed = with_position(placed, ["order", "digest"], ["tree"], name="place", total="size")
    leaves = cut_lineage(placed.select("tree", (F.col("place") - 1).alias("place"), "size", "digest", "row"))
    levels = _levels(leaves)
    subroots = _tops(leaves)
    for level in levels:
        subroots = subroots.unionByName(_tops(level))
    top = with_position(subroots.select("tree", "digest"), ["tree"], name="place", total="size")
    top = cut_lineage(top.select(F.lit(0).alias("all"), F.col("tree").alias("subtree"), (F.col("place") - 1).alias("place"), "size", "digest"))
    upper = _levels(top.withColumnRenamed("all", "tree"))
    root = _tops((upper[-1] if upper else top.withColumnRenamed("all", "tree"))).first()
    records = rows.sparkSession.createDataFrame([], "digest string, children array<string>")
    for level in [*levels, *upper]:
        records = records.unionByName(level.select("digest", "children"))
    return Manifest(root and root.digest, leaves, top, records, levels, upper)


def proofs(manifest: Manifest) -> DataFrame:
    """(row, leaf, subroot, path) of every row: the digests beside its way up to the root.

    row is a struct of the kept columns. path has a step for each level from the leaf to the root,
    with the digests before and after the one on the way, each side as one text.
    """
    spark = manifest.leaves.sparkSession
    start = spark.createDataFrame([(0, [])], f"tree int, path array<{_STEP}>")
    top = manifest.subroots.withColumnRenamed("all", "tree")
    reached = _walk(start, top, manifest.upper, 0).join(top.select("place", "subtree"), "place")
    tops = cut_lineage(reached.select(F.col("subtree").alias("tree"), F.col("digest").alias("subroot"), "path"))

    # The last step is taken for whole runs of leaves, as long as they share their path.
    leaves, below = manifest.leaves, tops.drop("subroot")
    runs = _tops(leaves).join(below, "tree").select("tree", F.lit(0).cast("long").alias("place"), "path", F.lit(None).cast("array<string>").alias("children"))
    if manifest.levels:
        ends = _walk(below, leaves, manifest.levels, 1)
        records = manifest.levels[0].select("digest", "children").dropDuplicates(["digest"])
        runs = runs.unionByName(ends.join(records, "digest").select("tree", "place", "path", "children"))
    runs = runs.join(tops.select("tree", "subroot"), "tree").withColumnRenamed("place", "run")
    found = leaves.withColumn("run", F.expr(f"place div {RUN}")).join(runs, ["tree", "run"])
    digit = F.expr(f"int(place % {RUN})")
    last = F.when(F.col("children").isNotNull(), F.array(_step(F.col("children"), digit))).otherwise(F.array().cast(f"array<{_STEP}>"))
    return found.select("row", F.col("digest").alias("leaf"), "subroot", F.reverse(F.concat("path", last)).alias("path"))


def siblings_digest(path: Column) -> Column:
    """One digest of all digests that a proof holds, level by level."""
    return F.sha2(_joined(F.transform(path, lambda step: F.concat(step["before"], step["after"]))), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to. It is the manifest's root only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))

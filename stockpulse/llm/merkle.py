"""Manifests of datasets as trees of digests, with proofs for single rows.

Rows are leaves.  Those of one group, in order, form a tree: every 16 neighbours become
the digest of their digests, until one is left.  The groups' tops form a tree in the same
way, and its top, the root, stands for the whole dataset: any change to any row changes it.

A manifest stores one record per inner digest, with its children's digests.  Proofs come
from the records alone, by descent from the root: a digit of a row's rank says which child
leads on, and the others are collected.  Rows that share digits descend together, so a
level costs one join of its own nodes, and only the last step touches every row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.llm.frames import join_on, stored

WIDTH = 16


def digest(*values) -> Column:
    """SHA-256, in lowercase hex, of the values one after another."""
    return F.sha2(F.concat(*values), 256)


def leaf_digest(*values) -> Column:
    """Digest of a row's values; each is preceded by its length in bytes, a null is ``-``."""
    def part(value) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(part, values))


def ranked(rows: DataFrame, order: list, name: str) -> DataFrame:
    """``rows`` stored in order with their position from 0 in the column ``name``.

    Range partitions are sorted and numbered each on its own, then shifted by the sizes of
    those before, so no task sees more than its own range.
    """
    at = F.monotonically_increasing_id()
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, at), "ranked")
    part = F.shiftright(name, 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    sizes = rows.groupBy(part.alias("_part")).count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    rows = rows.withColumn("_part", part).join(F.broadcast(sizes), "_part")
    return rows.withColumn(name, F.col(name) - F.shiftleft("_part", 33) + F.col("_before")).drop("_part", "_before")


def _height(size: Column) -> Column:
    """Levels above the leaves of a tree with ``size`` leaves."""
    levels = F.sequence(F.lit(1), F.lit(15))
    return F.size(F.filter(levels, lambda i: F.pow(F.lit(float(WIDTH)), i - 1) < size))


def _grow(nodes: DataFrame, name: str) -> tuple[DataFrame, list[DataFrame]]:
    """Tops of trees (``tree``, ``digest``), and the records of each level from the leaves up.

    ``nodes`` has the leaves: ``tree``, ``rank`` in it, ``height`` of it, ``digest``.
    """
    top = nodes.filter("height = 0").select("tree", "digest")
    levels = []
    for level in range(1, (nodes.agg(F.max("height")).first()[0] or 0) + 1):
        run = F.sort_array(F.collect_list(F.struct("rank", "digest")))
        nodes = (
            nodes.filter(F.col("height") >= level)
            .groupBy("tree", "height", F.expr(f"rank div {WIDTH}").alias("rank")).agg(run.alias("run"))
            .select("tree", "height", "rank", F.col("run.digest").alias("children"))
            .withColumn("digest", digest(F.array_join("children", "")))
        )
        nodes = stored(nodes, f"{name}-{level}")
        levels.append(nodes.select("digest", "children").distinct())
        top = top.unionByName(nodes.filter(F.col("height") == level).select("tree", "digest"))
    return top, levels


@dataclass
class Manifest:
    """``root`` and the records (``digest``, ``children``) under it, by level from the leaves up.

    ``rows`` are the leaves with their ``_group`` and ``_rank`` in it, ``groups`` the groups'
    tops in order.  ``root`` is None for an empty dataset.
    """

    root: str | None
    records: list[DataFrame]
    group_records: list[DataFrame]
    rows: DataFrame
    groups: DataFrame


def build_manifest(rows: DataFrame, *, group: str, order: str, leaf: str = "leaf") -> Manifest:
    """The manifest of ``rows``, which have their digest in the column ``leaf``.

    Groups and rows ascend, nulls first; rows with one value in ``order`` follow their
    digests.  Other columns of ``rows`` stay; names that begin with an underscore are taken.
    """
    placed = ranked(rows, [F.col(group).asc_nulls_first(), F.col(order).asc_nulls_first(), F.col(leaf)], "_rank")
    sizes = placed.groupBy(F.col(group).alias("_name")).agg(F.min("_rank").alias("_first"), F.count("*").alias("_size"))
    groups = ranked(sizes, ["_first"], "_group").withColumn("_height", _height(F.col("_size")))
    placed = join_on(placed.withColumn("_name", F.col(group)), groups, ["_name"])
    placed = stored(placed.withColumn("_rank", F.col("_rank") - F.col("_first")).drop("_name", "_first", "_size"), "leaves")
    tops, records = _grow(placed.select(F.col("_group").alias("tree"), F.col("_rank").alias("rank"),
                                        F.col("_height").alias("height"), F.col(leaf).alias("digest")), "records")
    groups = stored(tops.select(F.col("tree").alias("_group"), F.col("digest").alias("_top"))
                    .join(groups.select("_group", "_height"), "_group"), "groups")
    root, group_records = _grow(groups.select(F.lit(0).alias("tree"), F.col("_group").alias("rank"), F.col("_top").alias("digest"))
                                .withColumn("height", _height(F.lit(groups.count()))), "group-records")
    found = root.first()
    return Manifest(found and found["digest"], records, group_records, placed, groups)


def _others(children: Column, chosen: Column) -> Column:
    """The children before and after the chosen one."""
    return F.struct(
        F.array_join(F.slice(children, F.lit(1), chosen), "").alias("before"),
        F.array_join(F.slice(children, chosen + 2, F.lit(WIDTH)), "").alias("after"),
    )


def _descend(nodes: DataFrame, records: DataFrame) -> DataFrame:
    """From nodes (``tree``, ``rank``, ``digest``, ``path``) to their children."""
    below = nodes.join(records, "digest").select("tree", "rank", "path", "children", F.posexplode("children").alias("digit", "digest"))
    return below.select(
        "tree", (F.col("rank") * WIDTH + F.col("digit")).alias("rank"), "digest",
        F.concat("path", F.array(_others(F.col("children"), F.col("digit")))).alias("path"),
    )


def with_proofs(manifest: Manifest) -> DataFrame:
    """The manifest's rows with ``_top``, their group's digest, and ``_proof``.

    A proof lists, from the row up to the root, the digests before and after the one that
    leads on; :func:`root_from` folds it.
    """
    spark = manifest.rows.sparkSession
    no_path = F.expr("CAST(array() AS array<struct<before string, after string>>)")
    nodes = spark.range(1).select(F.lit(0).alias("tree"), F.lit(0).cast("long").alias("rank"),
                                  F.lit(manifest.root).alias("digest"), no_path.alias("path"))
    for records in reversed(manifest.group_records):
        nodes = _descend(nodes, records)
    # Every group's top, with the way to it.
    tops = nodes.select(F.col("rank").alias("_group"), "path").join(manifest.groups, "_group")
    tops = stored(tops.select(F.col("_group").alias("tree"), F.lit(0).cast("long").alias("rank"),
                              F.col("_top").alias("digest"), "path", F.col("_height").alias("height")), "group-paths")
    nodes = None
    for level in range(len(manifest.records), 0, -1):
        entering = tops.filter(F.col("height") == level).drop("height")
        nodes = entering if nodes is None else nodes.unionByName(entering)
        if level > 1:
            nodes = _descend(nodes, manifest.records[level - 1])
    lone = tops.filter("height = 0").select("tree", "rank", "path", F.lit(None).cast("array<string>").alias("children"))
    parents = lone
    if nodes is not None:
        parents = lone.unionByName(nodes.join(manifest.records[0], "digest").select("tree", "rank", "path", "children"))
    parents = parents.select(F.col("tree").alias("_group"), F.col("rank").alias("_parent"), "path", "children")
    last = F.array(_others(F.col("children"), F.expr(f"int(_rank % {WIDTH})")))
    rows = manifest.rows.drop("_height").join(manifest.groups.select("_group", "_top"), "_group")
    rows = rows.withColumn("_parent", F.expr(f"_rank div {WIDTH}")).join(parents, ["_group", "_parent"])
    path = F.when(F.col("children").isNull(), F.col("path")).otherwise(F.concat("path", last))
    return rows.withColumn("_proof", F.reverse(path)).drop("_group", "_rank", "_parent", "path", "children")


def root_from(leaf: Column, proof: Column) -> Column:
    """The root that a row with the digest ``leaf`` would have by its proof."""
    return F.aggregate(proof, leaf, lambda below, others: digest(others["before"], below, others["after"]))


def proof_digest(proof: Column) -> Column:
    """One digest that stands for a whole proof."""
    return F.sha2(F.array_join(F.transform(proof, lambda others: F.concat(others["before"], others["after"])), ""), 256)

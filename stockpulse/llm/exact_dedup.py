"""Exact duplicates by deterministic naming of text blocks.

Each text is cut into blocks of a fixed size, and equal blocks get equal integer
names.  Adjacent names are then paired and the pairs named in turn, until one
name is left per document; two documents share it exactly when their texts are
equal.  Names come from sorting the distinct blocks that share a hash, so no
collision can merge two texts, and they depend on the data alone: a recomputed
task gives the same names.

Everything runs in DataFrame functions.  Only distinct blocks are shuffled, after
each task has merged its own copies, so a text with very many copies weighs no
more than its number of tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.llm.frames import fresh_name, join_on, numbered, read_table, stored

BLOCK_CHARS = 4096
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_blocks(text: str, size: int = BLOCK_CHARS) -> Column:
    """The text lower-cased in A-Z only, as an array of blocks; empty and null texts have one empty block."""
    parts = F.regexp_extract_all(F.col(text), F.lit(f"(?s).{{1,{size}}}"), F.lit(0))
    parts = F.when(F.length(text) > 0, parts).otherwise(F.array(F.lit("")))
    return F.transform(parts, lambda p: F.translate(p, UPPER, LOWER))


def _ranked(distinct: DataFrame, columns: list[str]) -> DataFrame:
    """Number distinct values 1, 2, ... in sorted order among those with the same hash ``h``."""
    return distinct.withColumn("rank", F.row_number().over(Window.partitionBy("h").orderBy(*columns)))


def _hash_clashes(values: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values (``h`` and ``columns``) that share ``h`` with another one, with their ranks.

    For n distinct values about n * n / 2**65 clashes are expected: a handful for
    billions of values, so the result may be broadcast.
    """
    distinct = values.select("h", *columns).distinct()
    shared = distinct.groupBy("h").count().filter("count > 1").select("h")
    return _ranked(distinct.join(F.broadcast(shared), "h"), columns)


def _named(values: DataFrame, clashes: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``name``: the hash, and the rank among the few values that share it."""
    found = join_on(values, F.broadcast(clashes), ["h", *columns], "left")
    return found.withColumn("name", F.struct("h", F.coalesce("rank", F.lit(1)).alias("rank")))


def text_identities(docs: DataFrame, key: str, text: str = "text", size: int = BLOCK_CHARS) -> DataFrame:
    """``key``, ``identity`` and ``text_sha256`` per row; ``key`` must be unique.

    Equal identities mean equal texts after lower-casing A-Z.
    """
    blocks = docs.select(F.col(key).alias("k"), text_blocks(text, size).alias("blocks"))
    exploded = blocks.select("k", F.posexplode("blocks").alias("at", "block")).withColumn("h", F.xxhash64("block"))
    clashes = stored(_hash_clashes(exploded, ["block"]), "block-clashes")
    whole = blocks.select(
        "k", F.sha2(F.array_join("blocks", ""), 256).alias("sha"), F.size("blocks").alias("left"),
        F.posexplode("blocks").alias("at", "block"),
    ).withColumn("h", F.xxhash64("block"))
    names = stored(_named(whole, clashes, ["block"]).select("k", "sha", "left", "at", "name"), "names")
    done = names.filter("left = 1").select("k", "sha", "left", "name")
    names = names.filter("left > 1")
    level = 0
    while not names.isEmpty():
        level += 1
        pairs = names.groupBy("k", "sha", "left", F.expr("at div 2").alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("a"),
            F.max(F.when(F.col("at") % 2 == 1, F.col("name"))).alias("b"),
        ).withColumn("left", F.expr("(left + 1) div 2")).withColumn("h", F.xxhash64(F.lit(level), "a", "b"))
        pairs = stored(pairs, "name-pairs")
        names = stored(_named(pairs, _hash_clashes(pairs, ["a", "b"]), ["a", "b"])
                       .select("k", "sha", "left", "at", "name"), "names")
        done = done.unionByName(names.filter("left = 1").select("k", "sha", F.lit(1 << level).alias("left"), "name"))
        names = names.filter("left > 1")
    return done.select(F.col("k").alias(key), F.struct("left", "name").alias("identity"), F.col("sha").alias("text_sha256"))


def exact_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Name the duplicates of every row; one row per row of ``docs``.

    Columns: ``row`` (position in the table), ``key``, ``keep_id`` (the largest key
    among equal texts), ``group_size``, ``kept`` and ``text_sha256``.  Null texts
    count as empty.  Of rows that share the largest key the last in the table stays;
    a null key stays only if all keys of its group are null.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.col(text).alias("t"))
    return _judged(rows).withColumnRenamed("id", key)


def _judged(rows: DataFrame) -> DataFrame:
    """``exact_duplicates`` of ``row`` (unique), ``id`` and the text ``t``."""
    named = text_identities(rows.select(F.struct("row", "id").alias("k"), "t"), "k", "t")
    named = named.select("k.row", "k.id", "identity", "text_sha256")
    rank = F.struct(F.col("id").isNotNull().alias("known"), F.col("id").alias("id"), F.col("row").alias("row"))
    groups = named.groupBy("identity").agg(F.max(rank).alias("stays"), F.count("*").alias("group_size"))
    # Written first, groups and rows meet in a plain join, which splits a hot group over tasks.
    return named.join(stored(groups, "equal-texts"), "identity").select(
        "row", "id", F.col("stays.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the row that stays of each group of equal texts, with all its columns."""
    row = fresh_name(docs, "_row")
    rows = numbered(docs, row)
    judged = _judged(rows.select(F.col(row).alias("row"), F.col(key).alias("id"), F.col(text).alias("t")))
    dropped = judged.filter("not kept").select(F.col("row").alias(row))
    return rows.join(stored(dropped, "dropped"), row, "left_anti").drop(row)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_duplicates(read_table(spark, tables_dir, "documents")).drop("row")

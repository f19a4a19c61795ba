"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into segments, and each segment is described by its mean and
deviation.  From these alone follows a lower bound on the distance of two vectors,
and with their lengths an upper bound on their inner product.  Bounds go from one
segment to many; a pair that can't reach the query's k-th best score so far is
dropped, and only survivors are scored in full, in integers.

Queries and rows meet in blocks: a block of queries with a block of rows is one
record, so work spreads over tasks whatever the sizes of the two sides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.llm.frames import read_table, stored
from stockpulse.session import ship_package

QUERY_BLOCK, ROW_BLOCK = 1024, 4096
SEGMENTS = (1, 4, 16)
PAIRS_AT_ONCE = 1 << 16
# Query blocks together below this size are broadcast.
BROADCAST_BYTES = 32 << 20


def segment_features(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations of each segment; their inner product bounds that of the vectors."""
    width = vectors.shape[1]
    cuts = np.unique(np.linspace(0, width, min(segments, width) + 1).astype(int))
    sizes = np.diff(cuts)
    mean = np.add.reduceat(vectors, cuts[:-1], axis=1) / sizes
    square = np.add.reduceat(vectors * vectors, cuts[:-1], axis=1) / sizes
    return np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0))]) * np.sqrt(np.tile(sizes, 2))


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, row, score)`` of each query's ``k`` best rows, ties to the smaller id; integers throughout."""
    real_q, real_x = queries.astype(np.float64), rows.astype(np.float64)
    features = [(segment_features(real_q, s), segment_features(real_x, s)) for s in SEGMENTS]
    bound = features[0][0] @ features[0][1].T
    slack = 1e-9 * (np.linalg.norm(real_q, axis=1)[:, None] * np.linalg.norm(real_x, axis=1).max() + 1)
    other = query_ids[:, None] != ids
    bound = np.where(other, bound, -np.inf)
    # The k rows with the best coarse bounds give each query a first k-th best score.
    m = min(k, len(ids))
    likely = np.argpartition(-(features[1][0] @ features[1][1].T), m - 1, axis=1)[:, :m]
    score = np.einsum("qd,qmd->qm", queries, rows[likely]).astype(np.float64)
    score[~np.take_along_axis(other, likely, axis=1)] = -np.inf
    least = score.min(axis=1, keepdims=True) if m == k else np.full((len(queries), 1), -np.inf)
    alive = other & (bound + slack >= least)
    alive &= features[1][0] @ features[1][1].T + slack >= least
    q, x = np.nonzero(alive)
    out = []
    for at in range(0, len(q), PAIRS_AT_ONCE):
        a, b = q[at:at + PAIRS_AT_ONCE], x[at:at + PAIRS_AT_ONCE]
        fine = np.einsum("pd,pd->p", features[2][0][a], features[2][1][b]) + slack[a, 0] >= least[a, 0]
        a, b = a[fine], b[fine]
        exact = np.einsum("pd,pd->p", queries[a], rows[b])
        good = exact >= least[a, 0]
        out.append((a[good], b[good], exact[good]))
    if not out:
        return (np.zeros(0, np.int64),) * 3
    q, x, score = map(np.concatenate, zip(*out))
    order = np.lexsort((ids[x], -score, q))
    q, x, score = q[order], x[order], score[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    top = place < k
    return query_ids[q[top]], ids[x[top]], score[top]


def _search(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            sides = []
            for name in ("queries", "rows"):
                items = batch.column(name)[i].values
                ids, vectors = (items.field(j) for j in range(2))
                sides += [ids.to_numpy(zero_copy_only=False), vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)]
            columns = best_matches(*sides, k)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "id", "score"])


def _blocks(items: DataFrame, size: int, name: str) -> DataFrame:
    """Rows packed into lists of about ``size`` with vectors of one length each."""
    number = max(1, items.count() // size)
    return (
        items.withColumn("block", F.pmod(F.xxhash64("id", F.lit(name)), F.lit(number)))
        .groupBy("block", F.size("v").alias("width")).agg(F.collect_list(F.struct("id", "v")).alias(name))
    )


def nearest(vectors: DataFrame, is_query: Column, *, k: int, key: str = "vec_id", vector: str = "embedding",
            scale: float = 256.0) -> DataFrame:
    """The ``k`` highest inner products of each query with the other rows.

    Components x count as floor(scale * x).  Columns: ``query_id``, ``rank`` (from 1),
    ``key`` and ``score``; ties go to the smaller key.  Rows with the query's own key are
    no candidates.  Rows without a key, and vectors that are null, empty or hold a null
    or non-finite component take no part; vectors meet those of the same length.
    """
    x = F.col(vector)
    broken = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = vectors.filter(F.col(key).isNotNull() & x.isNotNull() & (F.size(x) > 0) & ~F.coalesce(broken, F.lit(True)))
    items = stored(usable.select(
        F.col(key).cast("long").alias("id"), F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks")), "vectors")
    queries = stored(_blocks(items.filter("asks"), QUERY_BLOCK, "queries"), "query-blocks")
    size = queries.agg(F.sum(F.size("queries") * F.col("width") * 8)).first()[0] or 0
    number = queries.agg(F.max("block")).first()[0] or 0
    rows = _blocks(items, ROW_BLOCK, "rows").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(number))))
    ship_package(vectors.sparkSession)
    pairs = rows.join(F.broadcast(queries) if size <= BROADCAST_BYTES else queries, ["block", "width"])
    found = pairs.select("queries", "rows").mapInArrow(partial(_search, k=k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)

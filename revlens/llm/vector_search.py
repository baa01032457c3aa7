"""Exact top-k inner-product search over integer vectors with the MaxScore method.

A vector's dimensions are the query terms. In a shard of candidates, each dimension has a
posting column and bounds on its values, which bound what it can add to a query's score.
Dimensions whose bounds add up to less than the query's k-th best score so far are
non-essential: no candidate can enter the result through them alone. MaxScore
(Turtle and Flood, 1995) therefore scores all candidates on the essential dimensions only,
and looks up the rest for those candidates that can still reach the k-th best score.

The queries and the candidates are dealt to blocks, every query block meets every shard
once, each meeting is one bounded task, and the shards' best answers are merged per query.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.common import kept, table

#: Values are scaled by this and rounded down, so scores are exact integers.
SCALE = 256
#: Dimensions are brought in this many at a time until few candidates can still win.
STEP = 8


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``(id, v)`` with integer components; without vectors that are null or hold a null,
    infinite or not-a-number component."""
    x = F.col("x")
    finite = F.forall(x, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) != float("inf")))
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("x"))
        .where(F.col("id").isNotNull() & x.isNotNull() & finite)
        .select("id", F.transform(x, lambda e: F.floor(e * scale)).alias("v"))
    )


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    made = np.zeros((len(vectors), width), dtype=np.int64)
    for row, v in enumerate(vectors):
        made[row, : len(v)] = v
    return made


def best_in_shard(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int
) -> list[tuple[int, int, int]]:
    """``(query id, id, score)`` of the ``k`` best candidates of each query, itself left out.

    ``ids`` ascend, and equal scores go to the smaller id. Products are summed as 64-bit
    integers; in double precision where that is exact, which is faster.
    """
    largest = max(int(np.abs(queries).max(initial=0)), int(np.abs(candidates).max(initial=0)))
    if largest**2 * max(queries.shape[1], 1) < 2**53:
        queries, candidates = queries.astype(np.float64), candidates.astype(np.float64)
    low, high = candidates.min(axis=0), candidates.max(axis=0)
    found = []
    best_first = np.argsort(-np.maximum(np.abs(low), np.abs(high)), kind="stable")
    sample = candidates[:: max(1, len(ids) // 1024)]
    sampled = ids[:: max(1, len(ids) // 1024)]
    # The k-th best of a few candidates is a first threshold for each query.
    first = queries @ sample.T
    first[query_ids[:, None] == sampled[None, :]] = np.iinfo(np.int64).min // 2
    for row, query in enumerate(queries):
        threshold = np.partition(first[row], -k)[-k] if len(sampled) > k else -math.inf
        most = np.maximum(query * low, query * high)
        order = best_first[np.argsort(-(most - np.minimum(query * low, query * high))[best_first], kind="stable")]
        rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)  # what dimensions from here on can add
        alive, score = np.arange(len(ids)), np.zeros(len(ids), dtype=queries.dtype)
        for start in range(0, len(order), STEP):
            dims = order[start : start + STEP]
            # Essential while most candidates are alive: whole posting columns; then lookups.
            part = candidates[:, dims] if len(alive) == len(ids) else candidates[np.ix_(alive, dims)]
            score = score + part @ query[dims]
            keep = score + rest[min(start + STEP, len(order))] >= threshold
            if not keep.all():
                alive, score = alive[keep], score[keep]
        own = ids[alive] != query_ids[row]
        alive, score = alive[own], score[own]
        if len(alive) > k:
            cut = np.partition(score, -k)[-k]
            top = np.flatnonzero(score >= cut)
            top = top[np.lexsort((ids[alive[top]], -score[top]))][:k]
            alive, score = alive[top], score[top]
        found += [(int(query_ids[row]), int(i), int(s)) for i, s in zip(ids[alive], score)]
    return found


def top_matches(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = SCALE,
    shard_rows: int = 8192,
    query_rows: int = 2048,
) -> DataFrame:
    """``(query_id, rank, id, score)``: for each query row its ``k`` best among ``vectors``.

    A query never matches its own id. Ties go to the smaller id; with fewer candidates than
    ``k``, all are returned. Vectors that are null or hold a null or non-finite component
    take no part; a shorter vector counts as filled up with zeros. Scores are exact while
    they fit in 64 bits. Other columns are ignored.
    """
    spark = vectors.sparkSession
    candidates = kept(usable_vectors(vectors, id_col, vector_col, scale), "vectors")
    asked = kept(usable_vectors(queries, id_col, vector_col, scale), "query-vectors")
    shards = max(1, math.ceil(candidates.count() / shard_rows))
    blocks = max(1, math.ceil(asked.count() / query_rows))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = asked.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "v").select(
        "block", every(shards).alias("shard"), "id", "v"
    )
    right = candidates.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), "id", "v").select(
        every(blocks).alias("block"), "shard", "id", "v"
    )

    def meet(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some) and len(others):
            others = others.sort_values("id", kind="stable")
            width = max(some["v"].map(len).max(), others["v"].map(len).max())
            found = best_in_shard(
                some["id"].to_numpy(), _matrix(some["v"], width), others["id"].to_numpy(), _matrix(others["v"], width), k
            )
        return pd.DataFrame(found, columns=["query_id", "id", "score"]).astype("int64")

    partial = (
        left.groupBy("block", "shard")
        .cogroup(right.groupBy("block", "shard"))
        .applyInPandas(meet, "query_id long, id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("id"))
    return (
        partial.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = table(spark, folder, "embeddings")
    return top_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score"
    )

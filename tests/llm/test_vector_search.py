"""Exact vector search against scoring every pair."""

import math
import random

import numpy as np

from revlens.llm.vector_search import top_matches

SCHEMA = "vec_id long, embedding array<float>, score string"


def _brute(vectors, queries, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors if v and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for q in queries:
        if q in whole:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            found += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(found)


def _found(spark, vectors, queries, **sizes):
    frame = spark.createDataFrame([(i, v, "x") for i, v in vectors], SCHEMA)
    asked = frame.where(frame.vec_id.isin(queries)) if queries else frame.limit(0)
    return sorted(tuple(r) for r in top_matches(frame, asked, k=3, **sizes).collect())


def test_matches_scoring_every_pair(spark):
    rng = random.Random(1)
    vectors = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.gauss(0, 0.3)]) for _ in range(20)]) for i in range(400)]
    vectors = [(i, np.array(v, dtype=np.float32).tolist()) for i, v in vectors]
    queries = list(range(0, 400, 7))
    assert _found(spark, vectors, queries, shard_rows=90, query_rows=20) == _brute(vectors, queries, 3)


def test_ties_few_candidates_and_unusable_vectors(spark):
    same = [1.0, 1.0]
    vectors = [(9, same), (4, same), (7, same), (1, same), (2, None), (3, [1.0, None]), (5, [math.nan, 1.0]), (6, [math.inf, 1.0])]
    assert _found(spark, vectors, [9, 1, 2, 3]) == _brute(vectors, [9, 1], 3)
    assert _found(spark, vectors[:2], [9]) == [(9, 1, 4, 131072)]
    assert _found(spark, vectors[:1], [9]) == [] and _found(spark, vectors, []) == []

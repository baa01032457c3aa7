"""The largest true clique of the friend graph: a largest set of users all friends of each other.

Exact method, distributed:

1. Edges become undirected and simple (direction and self-loops ignored).
2. Vertices are ranked by (degree, id), and every edge is pointed from its lower-ranked to
   its higher-ranked end. Every clique has exactly one lowest-ranked member v, and the
   rest of it lies among v's out-neighbours. Ranking by degree keeps out-neighbourhoods
   small even around a vertex everybody is friends with: that hub ranks last, so it has
   almost no out-neighbours.
3. The edges among each v's out-neighbours are the triangles through v, listed with two
   equi-joins (out-edge, out-edge of the neighbour, closing out-edge).
4. Each v's small local graph is searched exhaustively (Bron-Kerbosch with pivoting) in
   ``applyInPandas``; groups are keyed by v, so the search spreads over all tasks.
5. A top-1 over one candidate per vertex, plus every edge and every lone vertex for
   graphs without triangles, picks the largest clique, ties broken by the smallest
   sorted member list.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.components import orient_edges

_CANDIDATE_SCHEMA = "v string, members array<string>, size long"


def _best_clique_with(v: str, pairs: pd.DataFrame) -> tuple[list[str], int]:
    """Largest clique of {v} plus the local graph; smallest sorted member list on ties."""
    adj: dict[str, set[str]] = {}
    for a, b in zip(pairs["a"], pairs["b"]):
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    best: list = [0, None]

    def expand(r: list[str], p: set[str], x: set[str]) -> None:
        if len(r) + 1 + len(p) < best[0]:
            return
        if not p and not x:
            members = sorted(r + [v])
            if len(members) > best[0] or (len(members) == best[0] and members < best[1]):
                best[0], best[1] = len(members), members
            return
        if not p:
            return
        pivot = max(p | x, key=lambda u: len(adj[u] & p))
        for u in sorted(p - adj[pivot]):
            expand(r + [u], p & adj[u], x & adj[u])
            p = p - {u}
            x = x | {u}

    expand([], set(adj), set())
    return best[1], best[0]


def _search(pdf: pd.DataFrame) -> pd.DataFrame:
    v = pdf["v"].iloc[0]
    members, size = _best_clique_with(v, pdf)
    return pd.DataFrame({"v": [v], "members": [members], "size": [size]})


def largest_clique(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(member, clique_size)`` for the members of the chosen largest clique."""
    simple = orient_edges(edges)
    ends = simple.select(F.col("src").alias("id")).unionByName(simple.select(F.col("dst").alias("id")))
    degree = ends.groupBy("id").agg(F.count(F.lit(1)).alias("deg"))
    ranked = (
        simple.join(degree.select(F.col("id").alias("src"), F.col("deg").alias("ds")), "src")
        .join(degree.select(F.col("id").alias("dst"), F.col("deg").alias("dd")), "dst")
    )
    src_first = (F.col("ds") < F.col("dd")) | ((F.col("ds") == F.col("dd")) & (F.col("src") < F.col("dst")))
    out = ranked.select(
        F.when(src_first, F.col("src")).otherwise(F.col("dst")).alias("v"),
        F.when(src_first, F.col("dst")).otherwise(F.col("src")).alias("a"),
    )
    second = out.select(F.col("v").alias("a"), F.col("a").alias("b"))
    closing = out.select(F.col("v").alias("v"), F.col("a").alias("b"))
    triangles = out.join(second, "a").join(closing, ["v", "b"], "left_semi").select("v", "a", "b")
    per_vertex = triangles.groupBy("v").applyInPandas(_search, _CANDIDATE_SCHEMA)
    pairs = simple.select(
        F.col("dst").alias("v"), F.array(F.col("dst"), F.col("src")).alias("members"), F.lit(2).cast("long").alias("size")
    )
    singles = vertices.where(F.col("id").isNotNull()).select(
        F.col("id").alias("v"), F.array(F.col("id")).alias("members"), F.lit(1).cast("long").alias("size")
    )
    candidates = per_vertex.unionByName(pairs).unionByName(singles)
    best = candidates.orderBy(F.col("size").desc(), F.col("members").asc()).limit(1)
    return best.select(F.explode("members").alias("member"), F.col("size").alias("clique_size"))

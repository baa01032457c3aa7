"""The friend graph: parsing friend lists into edges and vertices, and reports on it.

Edges are directed ``(src, dst)``: a user and each friend they list. Vertices are every
user id plus every listed friend, including friends with no user row, an empty id ``""``
(from an empty list or a trailing comma) and a friend literally called ``None`` (from a
padded ``", None"`` token). Rows with a null user id are ignored, and a null friend list
gives no edge.

Friend lists may arrive as text (split on commas here) or as ready arrays of raw tokens;
both go through the same token rules in :mod:`revlens.functions.friends`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.friends import (
    NO_FRIENDS_MARKER,
    keep_token,
    parsed_friends,
    split_friends,
    trim_spaces,
)


def raw_tokens(users: DataFrame, *carried: str, friends: str = "friends") -> DataFrame:
    """``(user_id, tokens)``: the raw tokens of each list, whatever type the list arrived in.

    Columns named in ``carried`` come first, as they are.
    """
    dtype = users.schema[friends].dataType
    if isinstance(dtype, T.ArrayType):
        tokens = F.col(friends)
    elif isinstance(dtype, T.StringType):
        tokens = split_friends(F.col(friends))
    else:
        raise TypeError(f"friend lists must be text or an array of text, not {dtype.simpleString()}")
    return users.select(*carried, "user_id", tokens.alias("tokens"))


def user_adjacency(users: DataFrame) -> DataFrame:
    """Each user row with its friend text split into an array of untrimmed tokens.

    ``"a, b"`` gives ``["a", " b"]``, ``""`` gives ``[""]`` and null stays null; joining
    the array back with ``","`` gives the original text.
    """
    return raw_tokens(users).withColumnRenamed("tokens", "friends")


def edge_rows(users: DataFrame, *carried: str) -> DataFrame:
    """One ``(src, dst)`` row per surviving token, repeats included (no shuffle).

    Columns named in ``carried`` come first, as they are.
    """
    tokens = raw_tokens(users, *carried).where(F.col("user_id").isNotNull())
    return (
        tokens.select(*carried, "user_id", F.explode("tokens").alias("token"))
        .where(keep_token(F.col("token")))
        .select(*carried, F.col("user_id").alias("src"), trim_spaces(F.col("token")).alias("dst"))
    )


def friend_edges(users: DataFrame) -> DataFrame:
    """Distinct directed edges ``(src, dst)`` from the users' friend lists.

    Exploding runs inside the scan stage; the distinct shuffles on both columns, so a
    friend listed by everyone spreads across tasks and is combined map-side first.
    """
    return edge_rows(users).distinct()


def friend_vertices(users: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Distinct vertex ids: every non-null user id and every edge target."""
    if edges is None:
        edges = friend_edges(users)
    ids = users.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id"))
    return ids.unionByName(edges.select(F.col("dst").alias("id"))).distinct()


def graph_summary(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row: vertex count, distinct directed edge count, and self-loops among them.

    Both inputs are tagged and summed in a single aggregation.
    """
    tagged = vertices.select(
        F.lit(1).alias("v"), F.lit(0).alias("e"), F.lit(0).alias("s")
    ).unionByName(
        edges.select(
            F.lit(0).alias("v"),
            F.lit(1).alias("e"),
            (F.col("src") == F.col("dst")).cast("int").alias("s"),
        )
    )
    return tagged.agg(
        F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("vertices"),
        F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("edges"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("self_loops"),
    )


def edge_quality_counts(edges: DataFrame) -> DataFrame:
    """Targets that still hold a space, and targets equal to the marker ``None``."""
    return edges.agg(
        F.count_if(F.col("dst").contains(" ")).cast("bigint").alias("targets_with_space"),
        F.count_if(F.col("dst") == F.lit(NO_FRIENDS_MARKER)).cast("bigint").alias("targets_none"),
    )


def friend_token_report(users: DataFrame) -> DataFrame:
    """Counts of the oddities in raw friend lists that change the friend graph.

    Computed per row with array functions (no explode, no shuffle), then summed:
    null lists, tokens, marker tokens dropped, other tokens that trim to ``None``, tokens
    that trim to ``""``, tokens naming the user itself, and tokens whose trimmed value
    already occurred earlier in the same list (marker tokens excluded).
    """
    tok = raw_tokens(users)
    trimmed = F.transform("tokens", trim_spaces)
    kept = parsed_friends(F.col("tokens"))
    per_row = tok.select(
        F.col("tokens").isNull().cast("long").alias("null_lists"),
        F.coalesce(F.size("tokens"), F.lit(0)).alias("tokens"),
        F.size(F.filter("tokens", lambda t: t == F.lit(NO_FRIENDS_MARKER))).alias("none_dropped"),
        F.size(
            F.filter("tokens", lambda t: keep_token(t) & (trim_spaces(t) == F.lit(NO_FRIENDS_MARKER)))
        ).alias("none_kept"),
        F.size(F.filter(trimmed, lambda t: t == F.lit(""))).alias("empty_tokens"),
        F.size(F.filter(trimmed, lambda t: t == F.col("user_id"))).alias("self_tokens"),
        (F.size(kept) - F.size(F.array_distinct(kept))).alias("repeated_tokens"),
    )
    names = ["null_lists", "tokens", "none_dropped", "none_kept", "empty_tokens", "self_tokens", "repeated_tokens"]
    # size() of a null array is -1 (or null); clamp so null lists add nothing.
    return per_row.agg(
        *[F.coalesce(F.sum(F.greatest(F.col(n), F.lit(0))), F.lit(0)).cast("bigint").alias(n) for n in names]
    )


def friends_without_user(users: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Friend ids with no user row, with how many distinct users list each.

    Edges are counted per target first (partial aggregation collapses a much-listed
    target), so the anti join against user ids sees each target once.
    """
    if edges is None:
        edges = friend_edges(users)
    listed = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("listed_by"))
    user_ids = users.where(F.col("user_id").isNotNull()).select("user_id")
    return listed.join(user_ids, F.col("id") == F.col("user_id"), "left_anti").select(
        "id", F.col("listed_by").cast("bigint").alias("listed_by")
    )

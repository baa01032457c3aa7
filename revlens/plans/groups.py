"""Friend-group jobs: the friend graph, its connected components and reports on them.

"Friend groups" are the connected components of the friend graph with edge direction
ignored, singletons included; each is labelled by its smallest member id in binary order.

The graph is built once per run and written under the run's state folder (``edges`` and
``vertices``), so the component rounds, the labelling join and every report read compact
Parquet instead of re-parsing the friend lists. The state folder also makes the jobs
restartable: started again with the same ``state_dir`` on the same users, a job resumes
from its last committed round. A fingerprint of the users input guards against resuming
another input's state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import storage
from revlens.operators import components as cc
from revlens.operators import friends as fr
from revlens.operators import harbingers as hb
from revlens.operators.communities import communities
from revlens.sources import raw
from revlens.sources.files import GROUPS_CSV, GROUPS_SCHEMA, read_result_csv, write_csv


@dataclass(frozen=True)
class FriendGraph:
    vertices: DataFrame
    edges: DataFrame
    state_dir: str


def build_graph(users: DataFrame, state_dir: str | None = None) -> FriendGraph:
    """Parse friend lists into edges and vertices and persist both under ``state_dir``.

    ``users`` needs ``user_id`` and ``friends`` (text or array of raw tokens). The users'
    fingerprint is stored before the edges are written and checked on every restart.
    """
    spark = users.sparkSession
    state_dir = (state_dir or storage.new_run_folder(spark, "friend-graph")).rstrip("/")
    users = users.select("user_id", "friends")
    hashed = users.select("user_id", F.to_json(F.struct("friends")).alias("friends_json"))
    cc.check_fingerprint(spark, f"{state_dir}/input", cc.fingerprint(hashed, "user_id", "friends_json"))
    edges = storage.kept_frame(spark, state_dir, "edges", lambda: fr.friend_edges(users))
    vertices = storage.kept_frame(spark, state_dir, "vertices", lambda: fr.friend_vertices(users, edges))
    return FriendGraph(vertices, edges, state_dir)


def membership_of(graph: FriendGraph, *, max_rounds: int = 100) -> DataFrame:
    return cc.connected_components(
        graph.vertices, graph.edges, f"{graph.state_dir}/components", max_rounds=max_rounds
    )


def groups_from_users(users: DataFrame, state_dir: str | None = None, *, max_rounds: int = 100) -> DataFrame:
    """Group sizes ``(component, count)``, largest first, from any users frame."""
    return cc.sort_components(cc.component_sizes(membership_of(build_graph(users, state_dir), max_rounds=max_rounds)))


def _users(spark: SparkSession, input_path: str, fmt: str = "parquet") -> DataFrame:
    return raw.scan_users(spark, input_path, fmt)


def friend_group_membership(
    spark: SparkSession, input_path: str, *, state_dir: str | None = None, max_rounds: int = 100
) -> DataFrame:
    """Every vertex of the friend graph with its group label ``(id, component)``."""
    return membership_of(build_graph(_users(spark, input_path), state_dir), max_rounds=max_rounds)


def largest_friend_groups(
    spark: SparkSession,
    input_path: str,
    *,
    output_path: str | None = None,
    state_dir: str | None = None,
    max_rounds: int = 100,
    fmt: str = "parquet",
) -> DataFrame:
    """Size of every friend group, largest first, also written as ``cliques.csv``.

    The sorted sizes are checkpointed once; the CSV folder (no header, failing if it
    exists) and the returned frame both read that checkpoint.
    """
    storage.ensure_checkpoint_dir(spark)
    sizes = groups_from_users(_users(spark, input_path, fmt), state_dir, max_rounds=max_rounds)
    sizes = sizes.checkpoint(eager=True)
    if output_path is None:
        output_path = storage.new_run_folder(spark, "groups")
    write_csv(sizes, f"{output_path.rstrip('/')}/{GROUPS_CSV}")
    return sizes


def written_group_sizes(
    spark: SparkSession, input_path: str, *, output_path: str | None = None, state_dir: str | None = None
) -> DataFrame:
    """Write the group sizes as ``cliques.csv`` and read the written folder back."""
    if output_path is None:
        output_path = storage.new_run_folder(spark, "groups")
    largest_friend_groups(spark, input_path, output_path=output_path, state_dir=state_dir)
    return read_result_csv(spark, f"{output_path.rstrip('/')}/{GROUPS_CSV}", GROUPS_SCHEMA)


def friend_group_sizes(spark: SparkSession, input_path: str, *, state_dir: str | None = None) -> DataFrame:
    """Members per friend group ``(component, count)``, unsorted."""
    return cc.component_sizes(friend_group_membership(spark, input_path, state_dir=state_dir))


def sorted_group_sizes(spark: SparkSession, input_path: str, *, state_dir: str | None = None) -> DataFrame:
    """Members per friend group, largest first, as ``component STRING, count BIGINT``."""
    sizes = cc.sort_components(friend_group_sizes(spark, input_path, state_dir=state_dir))
    return sizes.select(F.col("component").cast("string"), F.col("count").cast("bigint"))


def friend_tokens(spark: SparkSession, input_path: str) -> DataFrame:
    """One row per raw friend-list token ``(user_id, position, token)``, untrimmed.

    Positions count from 0; a null list gives no row, an empty list one ``""`` token.
    """
    tokens = fr.raw_tokens(_users(spark, input_path)).where(F.col("user_id").isNotNull())
    return tokens.select("user_id", F.posexplode("tokens").alias("position", "token"))


def trimmed_friend_tokens(spark: SparkSession, input_path: str) -> DataFrame:
    """Each raw token with its spaces trimmed as ``friend`` (tabs kept)."""
    return friend_tokens(spark, input_path).withColumn("friend", fr.trim_spaces(F.col("token")))


def kept_friend_tokens(spark: SparkSession, input_path: str) -> DataFrame:
    """Raw tokens without the exact ``None`` marker, before trimming."""
    return friend_tokens(spark, input_path).where(fr.keep_token(F.col("token")))


def token_space_flags(spark: SparkSession, input_path: str) -> DataFrame:
    """Each raw token and whether it holds a space anywhere."""
    return friend_tokens(spark, input_path).withColumn("contains_space", F.col("token").contains(" "))


def edge_endpoints(spark: SparkSession, input_path: str) -> DataFrame:
    """One ``(src, dst)`` per surviving token, before de-duplication."""
    return fr.edge_rows(_users(spark, input_path))


def vertex_ids_with_repeats(spark: SparkSession, input_path: str) -> DataFrame:
    """User ids stacked on the targets of the distinct edges, repeats kept."""
    users = _users(spark, input_path)
    ids = users.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id"))
    return ids.unionByName(fr.friend_edges(users).select(F.col("dst").alias("id")))


def largest_component_size(spark: SparkSession, input_path: str, *, state_dir: str | None = None) -> DataFrame:
    """One row: the size of the largest friend group (0 when the graph is empty)."""
    sizes = cc.component_sizes(friend_group_membership(spark, input_path, state_dir=state_dir))
    return sizes.agg(F.coalesce(F.max("count"), F.lit(0)).cast("bigint").alias("largest"))


def group_size_distribution(spark: SparkSession, input_path: str, *, state_dir: str | None = None) -> DataFrame:
    """How many friend groups there are of each size."""
    sizes = cc.component_sizes(friend_group_membership(spark, input_path, state_dir=state_dir))
    return sizes.groupBy(F.col("count").alias("size")).agg(F.count(F.lit(1)).cast("bigint").alias("groups"))


def largest_group_members(spark: SparkSession, input_path: str, *, state_dir: str | None = None) -> DataFrame:
    """Members of the largest group (smallest label among equally large ones).

    The one winning label is found with a top-1 and then broadcast: a single row.
    """
    membership = friend_group_membership(spark, input_path, state_dir=state_dir)
    winner = cc.sort_components(cc.component_sizes(membership)).limit(1).select(
        F.col("component").alias("__winner")
    )
    return membership.join(F.broadcast(winner), F.col("component") == F.col("__winner")).select(
        "id", "component"
    )


def friend_hops_from_label(
    spark: SparkSession, input_path: str, *, state_dir: str | None = None
) -> DataFrame:
    """Every vertex with its group label and the fewest hops from the label to it."""
    graph = build_graph(_users(spark, input_path), state_dir)
    membership = membership_of(graph)
    return cc.hops_from_labels(membership, graph.edges, f"{graph.state_dir}/hops")


def friend_communities(spark: SparkSession, input_path: str, *, state_dir: str | None = None) -> DataFrame:
    """Every vertex with its group and its community, whose members are mostly friends of
    each other."""
    graph = build_graph(_users(spark, input_path), state_dir)
    return communities(graph.vertices, graph.edges, membership_of(graph), f"{graph.state_dir}/communities")


def user_adjacency(spark: SparkSession, input_path: str) -> DataFrame:
    """Each user row with its friend text split into an array of untrimmed tokens."""
    return fr.user_adjacency(_users(spark, input_path))


def friend_edges(spark: SparkSession, input_path: str) -> DataFrame:
    """Distinct directed friend edges ``(src, dst)``."""
    return fr.friend_edges(_users(spark, input_path))


def friend_vertices(spark: SparkSession, input_path: str) -> DataFrame:
    """Distinct vertex ids: every user plus everyone they list."""
    return fr.friend_vertices(_users(spark, input_path))


def friend_graph_summary(spark: SparkSession, input_path: str) -> DataFrame:
    """Vertex, edge and self-loop counts of the friend graph."""
    users = _users(spark, input_path)
    edges = fr.friend_edges(users)
    return fr.graph_summary(fr.friend_vertices(users, edges), edges)


def edge_quality_counts(spark: SparkSession, input_path: str) -> DataFrame:
    """Parsed edges whose target still holds a space or is the word None."""
    return fr.edge_quality_counts(fr.friend_edges(_users(spark, input_path)))


def friend_token_report(spark: SparkSession, input_path: str) -> DataFrame:
    """Counts of the oddities in the raw friend lists."""
    return fr.friend_token_report(_users(spark, input_path))


def friends_without_user(spark: SparkSession, input_path: str) -> DataFrame:
    """Listed friend ids with no user row, and how many users list each."""
    return fr.friends_without_user(_users(spark, input_path))


def harbingers_by_friend_group(
    spark: SparkSession, input_path: str, *, state_dir: str | None = None
) -> DataFrame:
    """Per friend group holding harbingers: members, harbinger members, their closures."""
    membership = friend_group_membership(spark, input_path, state_dir=state_dir)
    ranking = hb.closures_per_user(
        hb.closed_business_reviewers(raw.read_businesses(spark, input_path), raw.read_reviews(spark, input_path))
    ).where(F.col("user_id").isNotNull())
    per_group = (
        membership.join(ranking, F.col("id") == F.col("user_id"))
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("harbingers"), F.sum("count").alias("closures"))
    )
    sizes = cc.component_sizes(membership).withColumnRenamed("count", "members")
    return per_group.join(sizes, "component").select(
        "component",
        F.col("members").cast("bigint").alias("members"),
        F.col("harbingers").cast("bigint").alias("harbingers"),
        F.col("closures").cast("bigint").alias("closures"),
    )


def harbinger_friends(spark: SparkSession, input_path: str) -> DataFrame:
    """For each user, how many of the friends they list (other than themselves) are harbingers."""
    edges = fr.friend_edges(_users(spark, input_path)).where(F.col("src") != F.col("dst"))
    # Read from files, the harbingers are shuffled like the edges, so that the partition of
    # a friend whom everybody lists can be split.
    harbingers = storage.kept_frame(
        spark,
        storage.new_run_folder(spark, "harbinger-friends"),
        "harbingers",
        lambda: hb.closures_per_user(
            hb.closed_business_reviewers(raw.read_businesses(spark, input_path), raw.read_reviews(spark, input_path))
        )
        .where(F.col("user_id").isNotNull())
        .select("user_id"),
    )
    return (
        edges.join(harbingers, F.col("dst") == F.col("user_id"), "left_semi")
        .groupBy(F.col("src").alias("user_id"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("harbinger_friends"))
    )


def largest_true_clique(spark: SparkSession, input_path: str) -> DataFrame:
    """A largest set of users who are all friends of each other, one row per member."""
    from revlens.operators.cliques import largest_clique

    users = _users(spark, input_path)
    edges = fr.friend_edges(users)
    return largest_clique(fr.friend_vertices(users, edges), edges)

"""How friend groups grow and merge as later deliveries of user rows arrive.

Deliveries only ever add links, so a group of the starting graph stays together for good.
It is therefore treated as one vertex: the deliveries' links are rewritten once to join
groups and newcomers, and each delivery then works on those few rows, not on all users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import storage
from revlens.operators import components as cc
from revlens.operators import friends as fr
from revlens.plans.groups import build_graph, membership_of
from revlens.sources import raw

CHURN_SCHEMA = "delivery long, new_members long, merged_groups long, groups long, largest_group long"


def delivered_links(updates: DataFrame) -> DataFrame:
    """Distinct ``(delivery, src, dst)`` of every delivery; each user also links to itself,
    so that one without friends still counts."""
    users = updates.where(F.col("user_id").isNotNull()).select(
        "delivery", F.col("user_id").alias("src"), F.col("user_id").alias("dst")
    )
    return fr.edge_rows(updates, "delivery").unionByName(users).distinct()


def between_groups(links: DataFrame, membership: DataFrame) -> DataFrame:
    """The links with each end that already has a group replaced by the group's label."""
    for end in ("src", "dst"):
        known = membership.select(F.col("id").alias(end), "component")
        links = links.join(known, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    return links.select("delivery", "src", "dst").distinct()


def delivery_changes(before: DataFrame, after: DataFrame, sizes: DataFrame) -> DataFrame:
    """One row comparing group labels ``(id, component)`` before and after a delivery.

    ``sizes`` gives the members of the ids that stand for whole groups; any other id is one.
    """
    earlier = before.select("id", F.col("component").alias("earlier"))
    members = sizes.select(F.col("component").alias("id"), F.col("count").alias("members"))
    per_group = (
        after.join(earlier, "id", "left")
        .join(members, "id", "left")
        .groupBy("component")
        .agg(
            F.sum(F.coalesce("members", F.lit(1))).alias("members"),
            F.count_if(F.col("earlier").isNull()).alias("newcomers"),
            F.count_if(F.col("id") == F.col("earlier")).alias("standing"),  # one id per earlier group is its label
        )
    )
    return per_group.agg(
        F.coalesce(F.sum("newcomers"), F.lit(0)).alias("new_members"),
        F.coalesce(F.sum(F.when(F.col("standing") > 1, F.col("standing"))), F.lit(0)).alias("merged_groups"),
        F.count(F.lit(1)).alias("groups"),
        F.coalesce(F.max("members"), F.lit(0)).alias("largest_group"),
    )


def churn(users: DataFrame, updates: DataFrame, state_dir: str | None = None) -> DataFrame:
    """One row per delivery of ``updates``, applied to ``users`` in ascending order.

    ``new_members`` are vertices no earlier state held, ``merged_groups`` the groups that
    came to share one with another, ``groups`` and ``largest_group`` the state afterwards.
    Started again with the same ``state_dir`` and input, a stopped job resumes.
    """
    spark = users.sparkSession
    state_dir = (state_dir or storage.new_run_folder(spark, "group-churn")).rstrip("/")
    updates = updates.select("delivery", "user_id", "friends").where(F.col("delivery").isNotNull())
    cc.check_fingerprint(spark, f"{state_dir}/deliveries", cc.fingerprint(updates, *updates.columns))
    graph = build_graph(users, f"{state_dir}/start")
    membership = storage.kept_frame(spark, state_dir, "membership", lambda: membership_of(graph))
    links = storage.kept_frame(
        spark, state_dir, "links", lambda: between_groups(delivered_links(updates), membership)
    )
    all_sizes = cc.component_sizes(membership)
    ends = links.select(F.col("src").alias("component")).unionByName(links.select(F.col("dst").alias("component")))
    sizes = storage.kept_frame(
        spark, state_dir, "sizes", lambda: all_sizes.join(ends.distinct(), "component", "left_semi")
    )
    start = all_sizes.agg(F.count(F.lit(1)).alias("groups"), F.coalesce(F.max("count"), F.lit(0)).alias("largest")).first()
    untouched = start["groups"] - sizes.count()
    labels = sizes.select(F.col("component").alias("id"), "component")
    report = []
    for (delivery,) in updates.select("delivery").distinct().orderBy("delivery").collect():
        new = links.where(F.col("delivery") == delivery)
        before = labels
        labels = storage.kept_frame(
            spark, state_dir, f"labels-{delivery}",
            lambda: cc.merge_new_edges(before, new, f"{state_dir}/rounds-{delivery}"),
        )
        found = delivery_changes(before, labels, sizes).first()
        report.append(
            (delivery, found["new_members"], found["merged_groups"], untouched + found["groups"],
             max(start["largest"], found["largest_group"]))
        )
    return spark.createDataFrame(report, CHURN_SCHEMA)


def friend_group_churn(spark: SparkSession, input_path: str, *, state_dir: str | None = None) -> DataFrame:
    """How friend groups grew and merged with each later delivery of user rows."""
    return churn(raw.scan_users(spark, input_path), raw.read_user_updates(spark, input_path), state_dir)

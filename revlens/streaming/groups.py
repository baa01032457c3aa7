"""Streaming friend groups: group sizes kept current while user rows arrive.

The stream parses each arriving user row into friend edges, plus a marker edge from the
user to itself so that users without friends still become vertices. A repeated user row
adds nothing, so the stream keeps no state of its own. Groups only ever merge.

Labels are kept as a snapshot and the changes since. A micro-batch looks up the groups that its
edges touch, joins these groups by their labels alone, and writes a row for each new vertex
and for each label that gave way to another one. What a batch writes is thus in proportion to
what it merges, even when one group holds most users. Reading resolves the changes; when they
have grown as large as the snapshot, they are folded into a new one. Labels and changes are not
broadcast, since that would pass them through the driver again with every batch.

Snapshots and changes are named after the batch they end with. A batch reads only what earlier
batches have committed, so a batch replayed after a restart finds exactly the same labels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens import storage
from revlens.operators import components as cc
from revlens.operators import friends as fr
from revlens.sources import schemas
from revlens.streaming import common

_LABELS_SCHEMA = "id string, component string"
#: ``is_new``: a new vertex with its label, else a label and the one it gave way to.
_CHANGES_SCHEMA = f"{_LABELS_SCHEMA}, is_new boolean"


@dataclass(frozen=True)
class Labels:
    """Group labels as of some batch: members with the label they were given, and where labels
    went since."""

    members: DataFrame
    moved: DataFrame
    snapshot_rows: int
    change_rows: int

    def of(self, members: DataFrame) -> DataFrame:
        """``(id, component)`` with the present labels."""
        to = self.moved.select(F.col("id").alias("component"), F.col("component").alias("now"))
        return members.join(to.hint("merge"), "component", "left").select("id", F.coalesce("now", "component").alias("component"))


def labels_before(spark: SparkSession, state_dir: str, batch_id: int | None = None) -> Labels:
    """The labels that batches earlier than ``batch_id`` (or all) have left."""
    snapshot = common.newest_batch(spark, f"{state_dir}/labels", before=batch_id)
    later = common.committed_batches(spark, f"{state_dir}/changes", after=snapshot[0] if snapshot else -1)
    folders = {n: folder for n, folder in later if batch_id is None or n < batch_id}  # one of a replayed batch
    empty = spark.createDataFrame([], _LABELS_SCHEMA)
    members = spark.read.schema(_LABELS_SCHEMA).parquet(snapshot[1]) if snapshot else empty
    if not folders:
        return Labels(members, empty, members.count(), 0)
    changes = spark.read.schema(_CHANGES_SCHEMA).parquet(*folders.values())
    batch = F.regexp_extract("_metadata.file_path", rf"{common.BATCH_PREFIX}(\d+)", 1).cast("long")
    moved = changes.where(~F.col("is_new")).groupBy("id").agg(F.max_by("component", batch).alias("component"))
    added = changes.where("is_new").select("id", "component")
    return Labels(members.unionByName(added), moved, members.count(), changes.count())


def label_changes(labels: Labels, new_edges: DataFrame, work: str, *, max_rounds: int = 100) -> DataFrame:
    """``(id, component, is_new)``: what ``new_edges`` change about the labels."""
    spark = new_edges.sparkSession
    ends = new_edges.select(F.col("src").alias("id")).unionByName(new_edges.select(F.col("dst").alias("id"))).distinct()
    known = labels.of(labels.members.join(ends, "id", "left_semi"))
    # A new vertex stands for itself until it has joined a group.
    found = ends.join(known.hint("merge"), "id", "left").select(
        "id", F.coalesce("component", "id").alias("label"), F.col("component").isNull().alias("is_new")
    )
    found.write.parquet(f"{work}/ends")
    found = spark.read.parquet(f"{work}/ends")
    between = new_edges
    for end in ("src", "dst"):
        between = between.join(found.select(F.col("id").alias(end), F.col("label").alias(f"{end}_label")).hint("merge"), end)
    between = between.select(F.col("src_label").alias("src"), F.col("dst_label").alias("dst"))
    stars = cc.star_forest(between, f"{work}/rounds", max_rounds=max_rounds).select(F.col("src").alias("label"), F.col("dst").alias("now"))
    added = found.where("is_new").join(stars.hint("merge"), "label", "left").select("id", F.coalesce("now", "id").alias("component"), "is_new")
    gave_way = stars.join(found.where("is_new").select("label").hint("merge"), "label", "left_anti")
    earlier = labels.moved.join(gave_way.hint("merge"), F.col("component") == F.col("label")).select("id", "now")
    relabelled = gave_way.select(F.col("label").alias("id"), "now").unionByName(earlier)
    return added.unionByName(relabelled.select("id", F.col("now").alias("component"), F.lit(False).alias("is_new")))


def start_friend_group_stream(
    spark: SparkSession,
    users_folder: str,
    state_dir: str,
    *,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    max_rounds: int = 100,
) -> StreamingQuery:
    """Start keeping group labels current; progress and labels live under ``state_dir``."""
    state_dir = state_dir.rstrip("/")
    users = common.file_stream(spark, users_folder, schemas.USERS, files_per_trigger=files_per_trigger).select(
        "user_id", "friends"
    )
    markers = users.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("src"), F.col("user_id").alias("dst")
    )
    new_edges = fr.edge_rows(users).unionByName(markers)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        target = common.batch_folder(f"{state_dir}/changes", batch_id)
        work = f"{state_dir}/work/{target.rsplit('/', 1)[1]}"
        # Land the batch's new edges once, so the steps below read files rather than
        # re-running the streaming plan.
        batch.select("src", "dst").distinct().write.parquet(f"{work}/edges")
        before = labels_before(session, state_dir, batch_id)
        changes = label_changes(before, session.read.parquet(f"{work}/edges"), work, max_rounds=max_rounds)
        changes.write.parquet(target)
        storage.remove_own_folder(session, work)
        if before.change_rows + session.read.parquet(target).count() >= before.snapshot_rows:
            now = labels_before(session, state_dir, batch_id + 1)
            now.of(now.members).write.parquet(common.batch_folder(f"{state_dir}/labels", batch_id))

    writer = new_edges.writeStream.outputMode("append").foreachBatch(merge_batch)
    return common.start(writer, f"{state_dir}/checkpoint", available_now=available_now)


def current_groups(spark: SparkSession, state_dir: str) -> DataFrame:
    """Group sizes as of the last committed micro-batch, largest first."""
    labels = labels_before(spark, state_dir.rstrip("/"))
    return cc.sort_components(cc.component_sizes(labels.of(labels.members)))


def streaming_friend_groups(
    spark: SparkSession,
    users_folder: str,
    *,
    state_dir: str | None = None,
    files_per_trigger: int | None = 1,
) -> DataFrame:
    """Process every user file that has arrived, then return the current group sizes."""
    state_dir = state_dir or storage.new_run_folder(spark, "group-stream")
    common.finish(start_friend_group_stream(spark, users_folder, state_dir, files_per_trigger=files_per_trigger))
    return current_groups(spark, state_dir)

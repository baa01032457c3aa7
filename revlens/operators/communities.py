"""Communities inside friend groups, by label propagation.

One friend group can hold most users, so group sizes say little about who belongs together.
Each vertex starts with a label of its own. In every round all vertices at once take the label
that is most frequent among their neighbours and themselves, the smallest one of several. Labels
never cross from one group into another, and with the fixed rule for ties a rerun gives the
same communities.

The rounds run on the order-preserving numbers of the graph's ids. Labels are written each
round to the state folder, from which a stopped job resumes. A much-listed vertex does not
gather its neighbours' labels in one place: they are counted per label first, and its own label
reaches its neighbours through a join whose large partitions can be split. Labels are never
broadcast, since that would pass all of them through the driver in every round.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens import storage
from revlens.operators import components as cc

#: Labels can swing between two states forever, so the rounds end here.
ROUNDS = 30


def next_labels(around: DataFrame, labels: DataFrame) -> DataFrame:
    """``(vid, label, changed)`` after one round.

    ``around`` pairs every vertex with its neighbours and itself, ``(vid, near)``.
    """
    seen = around.join(labels.select(F.col("vid").alias("near"), "label").hint("merge"), "near")
    counted = seen.groupBy("vid", "label").agg(F.count(F.lit(1)).alias("n"), F.max(F.col("vid") == F.col("near")).alias("own"))
    best = counted.groupBy("vid").agg(
        F.max(F.struct("n", (-F.col("label")).alias("smallest"))).alias("best"), F.max(F.when(F.col("own"), F.col("label"))).alias("before")
    )
    label = -F.col("best.smallest")
    return best.select("vid", label.alias("label"), (label != F.col("before")).alias("changed"))


def communities(
    vertices: DataFrame, edges: DataFrame, membership: DataFrame, state_dir: str, *, rounds: int = ROUNDS
) -> DataFrame:
    """``(id, component, community)``: each vertex's group and the smallest id of its community.

    Edge direction, repeats and loops don't matter, and null ids are dropped. A vertex without
    neighbours is its own community. Rounds end when no label changes, or after ``rounds``.
    Started again with the same ``state_dir`` and graph, a stopped job resumes.
    """
    spark = vertices.sparkSession
    state_dir = state_dir.rstrip("/")
    cc.check_fingerprint(spark, state_dir, cc.fingerprint(edges, "src", "dst"))
    ids = storage.kept_frame(spark, state_dir, "ids", lambda: cc.number_ids(vertices, edges))

    def with_neighbours() -> DataFrame:
        one_way = cc.numbered(cc.orient_edges(edges), ids).select(F.col("src").alias("vid"), F.col("dst").alias("near"))
        other_way = one_way.select(F.col("near").alias("vid"), F.col("vid").alias("near"))
        return one_way.unionByName(other_way).unionByName(ids.select("vid", F.col("vid").alias("near")))

    around = storage.kept_frame(spark, state_dir, "around", with_neighbours)
    token = uuid.uuid4().hex[:8]
    done = cc.committed_steps(spark, state_dir, "labels=")
    number = done[-1].number if done else 0
    labels = spark.read.parquet(done[-1].folder) if done else ids.select("vid", F.col("vid").alias("label"), F.lit(True).alias("changed"))
    while number < rounds and not labels.where("changed").isEmpty():
        number += 1
        folder = f"{state_dir}/labels={number:05d}.{token}"
        next_labels(around, labels).write.parquet(folder)
        labels = spark.read.parquet(folder)
    first = labels.groupBy("label").agg(F.min("vid").alias("first"))
    names = ids.select(F.col("vid").alias("first"), F.col("id").alias("community"))
    named = labels.join(first.join(names.hint("merge"), "first").hint("merge"), "label")
    named = named.join(ids.where("is_vertex").select("vid", "id").hint("merge"), "vid")
    return named.select("id", "community").join(membership.hint("merge"), "id").select("id", "component", "community")

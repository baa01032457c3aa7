"""Streaming harbinger ranking: reviews arrive as a stream against the business listing.

Plan: bad reviews -> de-duplicated (business, reviewer) pairs (streaming state holds every
pair seen, so a pair re-sent later, or a late-dated review, never counts twice) ->
stream-static join with the closed listings (not deduplicated) -> running count per
user (streaming aggregation state). Each micro-batch writes the users whose count changed;
counts only grow, so the current ranking is the largest count written for each user, and
a replayed batch that writes its rows twice changes nothing. Each run ends by folding the
updates into a snapshot, so reading the ranking touches one snapshot plus the updates
written since.

For large state, run the session with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens import storage
from revlens.functions.reviews import is_bad
from revlens.operators import harbingers as ops
from revlens.sources import schemas
from revlens.sources.files import RANKING_SCHEMA
from revlens.streaming import common


def start_harbinger_stream(
    spark: SparkSession,
    reviews_folder: str,
    businesses: DataFrame,
    state_dir: str,
    *,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping the ranking current; progress and state live under ``state_dir``."""
    reviews = common.file_stream(spark, reviews_folder, schemas.REVIEWS, files_per_trigger=files_per_trigger)
    pairs = (
        reviews.where(is_bad(F.col("stars")))
        .select("business_id", "user_id")
        .dropDuplicates(["business_id", "user_id"])
    )
    closed = ops.closed_businesses(businesses.select("business_id", "is_open", "name"))
    counts = ops.closures_per_user(pairs.join(closed, "business_id"))
    updates = f"{state_dir.rstrip('/')}/updates"

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(common.batch_folder(updates, batch_id))

    writer = counts.writeStream.outputMode("update").foreachBatch(write_changes)
    return common.start(writer, f"{state_dir.rstrip('/')}/checkpoint", available_now=available_now)


def _latest_counts(spark: SparkSession, state_dir: str) -> tuple[DataFrame | None, int]:
    """Largest count per user over the newest snapshot and the updates written after it,
    with the last batch id they cover (-1 when nothing has been written)."""
    root = state_dir.rstrip("/")
    snapshot = common.newest_batch(spark, f"{root}/snapshots")
    covered = snapshot[0] if snapshot else -1
    # Listed once: a batch that lands meanwhile is in neither the counts nor the mark.
    updates = common.committed_batches(spark, f"{root}/updates", after=covered)
    folders = [f for _, f in updates] + ([snapshot[1]] if snapshot else [])
    if not folders:
        return None, covered
    last = updates[-1][0] if updates else covered
    counts = spark.read.schema(RANKING_SCHEMA).parquet(*folders).groupBy("user_id").agg(
        F.max("count").cast("bigint").alias("count")
    )
    return counts, last


def compact_updates(spark: SparkSession, state_dir: str) -> None:
    """Fold every committed update into a new snapshot, so later reads stay bounded by
    one snapshot plus the updates written after it. Safe to run at any time: counts only
    grow, so the snapshot is the largest count per user seen so far."""
    counts, last = _latest_counts(spark, state_dir)
    if counts is not None:
        counts.write.parquet(common.batch_folder(f"{state_dir.rstrip('/')}/snapshots", last))


def current_ranking(spark: SparkSession, state_dir: str) -> DataFrame:
    """The ranking as of the last committed micro-batch, largest first."""
    counts, _ = _latest_counts(spark, state_dir)
    if counts is None:
        return spark.createDataFrame([], RANKING_SCHEMA)
    return ops.sort_ranking(counts)


def streaming_harbingers(
    spark: SparkSession,
    reviews_folder: str,
    businesses: DataFrame,
    *,
    state_dir: str | None = None,
    files_per_trigger: int | None = 1,
) -> DataFrame:
    """Process every review file that has arrived, then return the current ranking."""
    state_dir = state_dir or storage.new_run_folder(spark, "harbinger-stream")
    common.finish(
        start_harbinger_stream(spark, reviews_folder, businesses, state_dir, files_per_trigger=files_per_trigger)
    )
    compact_updates(spark, state_dir)
    return current_ranking(spark, state_dir)

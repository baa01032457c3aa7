"""Streaming review ingest and streaming delivery upserts into the keyed review table.

Both jobs land the stream exactly once with Spark's own Parquet file sink (its commit
log means a restarted job neither loses nor doubles a file), and then refresh the keyed,
bucketed ``reviews_table`` from what has landed. The refresh can run after every run of the
stream, or on any schedule, and gives the same table however often it runs.

A review id is stored when all its landed rows, counting rows equal in the keyed columns as
one, are a single usable row. Every other row is written to a quarantine with its reason.

An ingest replaces the table by what has landed. An upsert changes only the ids whose landed
rows changed since its last refresh, so what other jobs write to the table stays, and writes
only the table's buckets that hold them. It keeps
the row that each id had before, and puts it back if the id turns out to be conflicting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens import storage
from revlens.operators import merge, quality
from revlens.sources import schemas, tables
from revlens.streaming import common

KEYED = list(quality.KEYED_REVIEW_COLUMNS)


def _landing(state_dir: str, name: str) -> str:
    return f"{state_dir.rstrip('/')}/{name}"


_KEYED_SCHEMA = "review_id string, user_id string, business_id string, stars double"
_STORED_SCHEMA = "review_id string, user_id string, business_id string, stars long"


def start_landing(
    spark: SparkSession, folder: str, state_dir: str, *, files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start landing a review stream under ``state_dir``, every row exactly once."""
    rows = common.file_stream(spark, folder, schemas.REVIEWS, files_per_trigger=files_per_trigger).select(*KEYED)
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", _landing(state_dir, "landed"))
    return common.start(writer, _landing(state_dir, "checkpoint"), available_now=available_now)


def _decided(spark: SparkSession, state_dir: str, refresh: str) -> DataFrame:
    """Decisions on the distinct landed rows, written under ``refresh`` with the quarantine."""
    landed = _landing(state_dir, "landed")
    if storage.path_exists(spark, f"{landed}/_spark_metadata"):
        rows = spark.read.schema(_KEYED_SCHEMA).parquet(landed)
    else:
        rows = spark.createDataFrame([], _KEYED_SCHEMA)
    merge.delivery_decisions(rows).write.parquet(f"{refresh}/decisions")
    decisions = spark.read.parquet(f"{refresh}/decisions")
    decisions.where(F.col("reason").isNotNull()).write.parquet(f"{refresh}/quarantine")
    return decisions


def _next_refresh(spark: SparkSession, state_dir: str) -> str:
    done = common.newest_batch(spark, _landing(state_dir, "refreshed"))
    return common.batch_folder(_landing(state_dir, "refresh"), done[0] + 1 if done else 0)


def _finish_refresh(spark: SparkSession, state_dir: str, refresh: str) -> None:
    number = int(refresh.rsplit("=", 1)[1].partition(".")[0])
    marker = spark.createDataFrame([(refresh,)], "refresh string").coalesce(1)
    marker.write.json(common.batch_folder(_landing(state_dir, "refreshed"), number))


def _last_refresh(spark: SparkSession, state_dir: str) -> str | None:
    done = common.newest_batch(spark, _landing(state_dir, "refreshed"))
    return spark.read.json(done[1]).first()["refresh"] if done else None


def quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """The distinct landed rows that the last refresh didn't store, each with its reason."""
    return spark.read.parquet(f"{_last_refresh(spark, state_dir)}/quarantine")


def refresh_ingested_table(
    spark: SparkSession, state_dir: str, *, database: str, buckets: int = schemas.DEFAULT_BUCKETS
) -> DataFrame:
    """Rebuild ``reviews_table`` from the landed rows; returns the stored table."""
    refresh = _next_refresh(spark, state_dir)
    kept = merge.applied_rows(_decided(spark, state_dir, refresh))
    tables.replace_keyed_table(spark, kept, "reviews_table", schemas.REVIEWS_KEY, database=database, buckets=buckets)
    _finish_refresh(spark, state_dir, refresh)
    return tables.read_table(spark, "reviews_table", database)


def streaming_review_ingest(
    spark: SparkSession,
    reviews_folder: str,
    *,
    state_dir: str | None = None,
    database: str | None = None,
    files_per_trigger: int | None = 1,
) -> DataFrame:
    """Land every review file that has arrived, refresh the keyed table, return it."""
    from revlens.plans.loading import prepare_database

    state_dir = state_dir or storage.new_run_folder(spark, "review-ingest")
    common.finish(start_landing(spark, reviews_folder, state_dir, files_per_trigger=files_per_trigger))
    return refresh_ingested_table(spark, state_dir, database=prepare_database(spark, database))


def refresh_upserted_table(spark: SparkSession, state_dir: str, *, database: str) -> DataFrame:
    """Apply what changed in the landed delivery to ``reviews_table``; returns the new table."""
    stored = tables.read_table(spark, "reviews_table", database).select(*KEYED)
    last, refresh = _last_refresh(spark, state_dir), _next_refresh(spark, state_dir)
    now = merge.applied_rows(_decided(spark, state_dir, refresh))
    before = merge.applied_rows(spark.read.parquet(f"{last}/decisions")) if last else spark.createDataFrame([], _STORED_SCHEMA)
    changed, gone = now.exceptAll(before), before.join(now, "review_id", "left_anti")

    # The row each id had before this stream first touched it, null fields if it had none. A
    # refresh that was stopped has left its own here, so the earliest one counts.
    root = _landing(state_dir, "originals")
    kept = [folder for _, folder in common.committed_batches(spark, root)]
    known = spark.read.parquet(*kept) if kept else spark.createDataFrame([], _STORED_SCHEMA)
    first_seen = changed.select("review_id").join(known, "review_id", "left_anti").join(stored, "review_id", "left")
    number = int(refresh.rsplit("=", 1)[1].partition(".")[0])
    first_seen.select(*KEYED).write.parquet(common.batch_folder(root, number))

    restored = gone.select("review_id").join(known, "review_id", "left")
    put_back = F.when(F.col("user_id").isNotNull(), F.struct(*KEYED))  # null: there was no such row
    targets = tables.as_targets(changed.select(*KEYED), schemas.REVIEWS_KEY).unionByName(
        restored.select("review_id", put_back.alias("after"))
    )
    tables.change_rows(spark, targets, "reviews_table", database=database)
    _finish_refresh(spark, state_dir, refresh)
    return tables.read_table(spark, "reviews_table", database)


def streaming_upsert_reviews(
    spark: SparkSession,
    delivery_folder: str,
    *,
    database: str,
    state_dir: str | None = None,
    files_per_trigger: int | None = 1,
) -> DataFrame:
    """Land every delivery file that has arrived and apply the delivery to the table."""
    state_dir = state_dir or storage.new_run_folder(spark, "review-upsert")
    common.finish(start_landing(spark, delivery_folder, state_dir, files_per_trigger=files_per_trigger))
    return refresh_upserted_table(spark, state_dir, database=database)

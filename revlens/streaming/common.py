"""Shared pieces of the streaming jobs: file-stream sources, run control and batch outputs.

Deliveries arrive as Parquet files dropped into a folder. Each job keeps its progress
and operator state in a checkpoint folder on shared storage, so a stopped job started
again with the same folders resumes where it left off: committed input is never read
twice and no input is lost.

Per-batch outputs written from ``foreachBatch`` go to a folder named after the batch id
plus a per-attempt token. A batch replayed after a failure writes a second folder with
the same rows; every reader of these outputs is written so that such a copy changes
nothing (it takes a maximum, or the latest committed version).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revlens import storage

BATCH_PREFIX = "batch="


def file_stream(spark: SparkSession, folder: str, schema, *, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, read with a declared schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def start(writer, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Start a stream writer; with ``available_now`` it processes what has arrived, then stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def finish(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything, surfacing any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_PREFIX}{batch_id:09d}.{uuid.uuid4().hex[:8]}"


def _batches(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    names = [n for n in storage.list_subfolders(spark, root) if n.startswith(BATCH_PREFIX)]
    return sorted((int(n[len(BATCH_PREFIX):].partition(".")[0]), f"{root.rstrip('/')}/{n}") for n in names)


def committed_batches(spark: SparkSession, root: str, *, after: int = -1) -> list[tuple[int, str]]:
    """``(batch id, folder)`` of the committed per-batch outputs past batch ``after``, in order."""
    return [(n, f) for n, f in _batches(spark, root) if n > after and storage.is_committed(spark, f)]


def newest_batch(spark: SparkSession, root: str, *, before: int | None = None) -> tuple[int, str] | None:
    """The last committed output, of a batch earlier than ``before`` if given."""
    for n, folder in reversed(_batches(spark, root)):
        if (before is None or n < before) and storage.is_committed(spark, folder):
            return n, folder
    return None

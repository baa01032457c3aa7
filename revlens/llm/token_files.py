"""Token ids of a corpus in compact files that numpy decodes by table lookup.

Ids are replaced by their frequency rank, so that common tokens are small numbers. A rank
takes one or two bytes in the data stream; a separate control stream has one bit for each
rank, set when it takes two (after Lemire et al., "Stream VByte", 2018). The decoder turns a
control byte into the lengths of eight ranks with one table lookup and needs no branches.

The files are Parquet folders: ``documents`` holds one row per document in ascending id order
(``shard``, ``id``, ``start_in_shard``, ``n_tokens``, ``control``, ``data``), ``vocabulary``
the id of each rank. Shards follow each other in id order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.common import kept, map_batches, table, work_folder
from revlens.llm.tokens import ID_TYPE, document_ids, tokenizer_file

#: The byte lengths of the eight ranks that a control byte stands for.
LENGTHS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little") + np.uint8(1)
IDS = 1 << 16


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of ranks below 65,536."""
    wide = ranks > 0xFF
    pairs = ranks.astype("<u2").view(np.uint8).reshape(-1, 2)
    stored = np.column_stack((np.ones(len(ranks), dtype=bool), wide))
    return np.packbits(wide, bitorder="little").tobytes(), pairs[stored].tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that ``encode_ranks`` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    ends = np.cumsum(lengths, dtype=np.int64)
    stream = np.frombuffer(data, np.uint8).astype(np.uint16)
    return stream[ends - lengths] | (stream[ends - 1] << 8) * (lengths == 2)


def count_tokens(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs in ``encoded`` (ids, compressed)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        total = np.zeros(IDS, dtype=np.int64)
        for batch in batches:
            documents = [_unpacked(*row) for row in zip(*(c.to_pylist() for c in batch.columns))]
            total += np.bincount(np.concatenate(documents or [np.zeros(0, ID_TYPE)]), minlength=IDS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int64)), pa.array(total[seen])], names=["token", "n"])

    counts = np.zeros(IDS, dtype=np.int64)
    per_task = encoded.select("n_tokens", "ids").mapInArrow(count, "token long, n long")
    for row in per_task.groupBy("token").agg(F.sum("n").alias("n")).collect():  # at most one row per id
        counts[row["token"]] = row["n"]
    return counts


def _packed(ids: bytes) -> bytes:
    return pa.compress(ids, codec="zstd", asbytes=True)


def _unpacked(n: int, ids: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(ids, n * ID_TYPE.itemsize, codec="zstd"), ID_TYPE)


def write_token_files(docs: DataFrame, folder: str, path: str, *, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize ``docs`` and write their ids, an end id after each document, to ``folder``.

    A null or empty text is a single end id. Repeated ids keep their rows, next to each other;
    rows without an id come first. Other columns are ignored.
    """

    def tokenize(batch: dict[str, list]) -> dict[str, list]:
        ids = document_ids(batch["text"], path)
        return {
            "id": batch["id"],
            "n_tokens": [len(i) // ID_TYPE.itemsize for i in ids],
            "ids": [_packed(i) for i in ids],
        }

    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    encoded = kept(map_batches(named, "id long, n_tokens long, ids binary", tokenize), "token-ids")
    by_frequency = np.argsort(-count_tokens(encoded), kind="stable")
    rank_of = np.empty(IDS, dtype=ID_TYPE)
    rank_of[by_frequency] = np.arange(IDS)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        done = 0
        for batch in batches:
            ids, counts, packed = (c.to_pylist() for c in batch.columns)
            starts = done + np.cumsum([0, *counts])
            done = int(starts[-1])
            streams = [encode_ranks(rank_of[_unpacked(n, i)]) for n, i in zip(counts, packed)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(starts[:-1], pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array([c for c, _ in streams], pa.binary()),
                    pa.array([d for _, d in streams], pa.binary()),
                ],
                names=["id", "start_in_shard", "n_tokens", "control", "data"],
            )

    ordered = encoded.repartitionByRange("id").sortWithinPartitions("id", "n_tokens")
    ordered.mapInArrow(encode, "id long, start_in_shard long, n_tokens long, control binary, data binary").select(
        F.spark_partition_id().alias("shard"), "*"
    ).write.parquet(f"{folder}/documents")
    docs.sparkSession.createDataFrame(
        [(rank, int(token)) for rank, token in enumerate(by_frequency)], "rank int, token int"
    ).coalesce(1).write.parquet(f"{folder}/vocabulary")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, start, n_tokens, ids)``: each document's ids as little-endian 32-bit integers, and
    how many ids all documents before it have."""
    files = spark.read.parquet(f"{folder}/documents")
    vocabulary = np.zeros(IDS, dtype="<u4")
    for rank, token in spark.read.parquet(f"{folder}/vocabulary").collect():  # as many rows as ids
        vocabulary[rank] = token
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (
        files.groupBy("shard")
        .agg(F.sum("n_tokens").alias("n"))
        .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    )

    def decode(batch: dict[str, list]) -> dict[str, list]:
        streams = zip(batch["control"], batch["data"], batch["n_tokens"])
        return {
            "id": batch["id"],
            "start": batch["start"],
            "n_tokens": batch["n_tokens"],
            "ids": [vocabulary[decode_ranks(*s)].tobytes() for s in streams],
        }

    placed = files.join(F.broadcast(shards), "shard").select(  # one row per written file
        "id", (F.col("first") + F.col("start_in_shard")).alias("start"), "n_tokens", "control", "data"
    )
    return map_batches(placed, "id long, start long, n_tokens long, ids binary", decode)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files, and what reading the files gives."""
    target = work_folder(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), target, tokenizer_file())
    return read_token_files(spark, target).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )

"""Draw documents that read like a target collection: importance resampling on hashed n-grams.

A document's features are its runs of up to ``max_words`` words, hashed into buckets. A bucket
is worth the logarithm of how much more often the target has it than the corpus, and a
document the sum over its features. Gumbel noise made from the document's id turns the
highest sums into a weighted draw without replacement (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023).

Each text is scanned once, with one space between its words, and the checksum (CRC-32) of
everything up to each word's end is stored. The checksum of any run of words follows from two
of these: that of the text before the run, shifted by the run's length, cancels out of that of
the text up to the run's end. Counting and weighing both work on the stored checksums.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import kept, map_batches, ranked, table

BUCKETS = 10_000
#: CRC-32's polynomial, lowest power in the highest bit.
_POLYNOMIAL = 0xEDB88320
#: Keeps digits, a-z and non-ASCII bytes, makes A-Z small, and turns all else into spaces.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)


def _one_byte(checksums: np.ndarray) -> np.ndarray:
    """The checksums' registers after one more zero byte."""
    for _ in range(8):
        checksums = checksums >> np.uint32(1) ^ np.where(checksums & np.uint32(1), np.uint32(_POLYNOMIAL), np.uint32(0))
    return checksums


def _shifted_by(tables: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    """A linear map, given by its values for each of the four bytes, applied to checksums."""
    parts = [tables[..., k, :] for k in range(4)]
    found = parts[0][checksums & np.uint32(255)]
    for k in range(1, 4):
        found = found ^ parts[k][checksums >> np.uint32(8 * k) & np.uint32(255)]
    return found


@lru_cache(maxsize=64)
def _doubling(power: int) -> np.ndarray:
    """Tables of the shift by ``2 ** power`` bytes."""
    if power == 0:
        return np.stack([_one_byte(np.arange(256, dtype=np.uint32) << np.uint32(8 * k)) for k in range(4)])
    half = _doubling(power - 1)
    return _shifted_by(half, half)


def shifted(checksums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each checksum multiplied, over GF(2), by as many bytes as ``lengths`` says."""
    made, power = checksums.copy(), 0
    while (lengths >> power).any():
        chosen = np.flatnonzero(lengths >> power & 1)
        made[chosen] = _shifted_by(_doubling(power), made[chosen])
        power += 1
    return made


def running_checksums(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The checksum of the normalised text up to each word's end, and where each word ends.

    The text before the first word counts as the empty one, so the arrays start with 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    spaced = [b" " + w for w in words]
    spaced[:1] = words[:1]
    checksums = np.fromiter(accumulate(spaced, lambda c, w: zlib.crc32(w, c), initial=0), np.uint32, len(words) + 1)
    ends = np.fromiter(accumulate(map(len, spaced), initial=0), np.int64, len(words) + 1)
    return checksums, ends


def run_checksums(checksums: np.ndarray, ends: np.ndarray, words: int) -> np.ndarray:
    """CRC-32 of every run of ``words`` consecutive words, joined by one space."""
    if len(checksums) <= words:
        return np.zeros(0, dtype=np.uint32)
    before, start = checksums[:-words].copy(), ends[:-words].copy()
    # The space ahead of a run that doesn't begin the text belongs to what comes before it.
    register = before[1:] ^ np.uint32(0xFFFFFFFF)
    register = _doubling(0)[0][(register ^ np.uint32(32)) & np.uint32(255)] ^ register >> np.uint32(8)
    before[1:] = register ^ np.uint32(0xFFFFFFFF)
    start[1:] += 1
    return checksums[words:] ^ shifted(before, ends[words:] - start)


def with_checksums(docs: DataFrame, id_col: str | None, text_col: str) -> DataFrame:
    """``(id, checksums, ends)`` of every row, the latter two as packed 4-byte integers."""
    named = docs.select((F.col(id_col) if id_col else F.lit(None)).cast("long").alias("id"), F.col(text_col).alias("text"))

    def scan(batch: dict[str, list]) -> dict[str, list]:
        made = [running_checksums(t) for t in batch["text"]]
        return {
            "id": batch["id"],
            "checksums": [c.astype("<u4").tobytes() for c, _ in made],
            "ends": [e.astype("<u4").tobytes() for _, e in made],
        }

    return map_batches(named, "id long, checksums binary, ends binary", scan)


def _buckets(checksums: bytes, ends: bytes, max_words: int, buckets: int) -> np.ndarray:
    up_to, at = np.frombuffer(checksums, "<u4"), np.frombuffer(ends, "<u4").astype(np.int64)
    return np.concatenate([run_checksums(up_to, at, n) for n in range(1, max_words + 1)]) % np.uint32(buckets)


def bucket_counts(scanned: DataFrame, max_words: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for checksums, ends in zip(*(c.to_pylist() for c in batch.columns)):
                total += np.bincount(_buckets(checksums, ends, max_words, buckets), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    found = np.zeros(buckets, dtype=np.int64)
    counted = scanned.select("checksums", "ends").mapInArrow(count, "bucket long, n long")
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row per bucket at most
        found[row["bucket"]] = row["n"]
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature in each bucket adds to a document's weight, in thousandths, rounded down."""
    buckets, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array(
        [math.floor(1000 * math.log((b + 1) * (s + buckets) / ((a + 1) * (t + buckets)))) for a, b in zip(corpus.tolist(), target.tolist())],
        dtype=np.int64,
    )


def resampled(
    docs: DataFrame,
    target: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    max_words: int = 1,
    buckets: int = BUCKETS,
    min_words: int = 20,
    percent: int = 10,
    seed: int = 2024,
) -> DataFrame:
    """``(id, n_features, weight, score, rank)`` of every row: ``rank`` counts the drawn
    documents from 1 and is null for the others.

    ``percent`` of the documents with at least ``min_words`` words are drawn, rounded down.
    Null and empty texts have no features and weigh 0. Rows that repeat an id share its noise
    and are drawn one by one; rows without an id share that of the empty id. Among equal scores the
    smaller id goes first, a missing one before all others. Other columns are ignored.
    """
    scanned = kept(with_checksums(docs, id_col, text_col), "running-checksums")
    gains = bucket_gains(
        bucket_counts(scanned, max_words, buckets),
        bucket_counts(with_checksums(target, None, target_text_col), max_words, buckets),
    )

    def weigh(batch: dict[str, list]) -> dict[str, list]:
        found = [_buckets(c, e, max_words, buckets) for c, e in zip(batch["checksums"], batch["ends"])]
        return {
            "id": batch["id"],
            "n_words": [len(e) // 4 - 1 for e in batch["ends"]],
            "n_features": [len(f) for f in found],
            "weight": [int(gains[f].sum()) for f in found],
        }

    weighed = map_batches(scanned, "id long, n_words long, n_features long, weight long", weigh)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = weighed.select(
        "id",
        "n_features",
        "weight",
        (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).alias("score"),
        (F.col("n_words") >= min_words).alias("long_enough"),
    )
    placed = ranked(scored, F.col("long_enough").desc(), F.col("score").desc(), F.col("id").asc())
    drawn = percent * placed.where("long_enough").count() // 100
    chosen = F.col("long_enough") & (F.col("place") <= drawn)
    return placed.select("id", "n_features", "weight", "score", F.when(chosen, F.col("place")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its weight as benchmark-like text and its place in the draw."""
    found = resampled(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")

"""Quality selection by importance resampling towards documents known to be good.

Two bag-of-n-grams models over hashed words and word pairs are counted: one of the target
(good examples), one of the raw corpus. A document's importance weight is the ratio of its
likelihoods under the two (Xie et al., "Data Selection for Language Models via Importance
Resampling", NeurIPS 2023). Sampling without replacement in proportion to the weights is a
top-k over the log weights with Gumbel noise added, so it needs no pass per draw.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import kept, map_batches, table

BUCKETS = 1 << 14
#: At most this many good examples are looked up; the raw model counts all documents.
MAX_EXAMPLES = 20_000
SMOOTHING = 5.0
#: A document is rejected when the models make it this many times likelier to be raw text.
ODDS_AGAINST = 20.0
SEED = 11
_UNIT = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|[!-/:-@\[-`{-~]+")


def features(text: str | None) -> np.ndarray:
    """Hash buckets of a text's words, runs of punctuation and pairs of neighbours."""
    units = _UNIT.findall((text or "").encode("utf-8", "surrogatepass"))
    one = np.fromiter(map(zlib.crc32, units), dtype=np.uint64, count=len(units))
    two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ one[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    two[one[:-1] == one[1:]] = 0  # a repeated word is the same feature for every word
    return np.concatenate((one, two >> np.uint64(20))) % np.uint64(BUCKETS)


def count_features(docs: DataFrame) -> np.ndarray:
    """Counts by row: of the target documents, of all, and how many documents have the bucket.

    ``docs`` are (text, target). The last column counts the documents themselves.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        counts = np.zeros((3, BUCKETS + 1), dtype=np.int64)
        for batch in batches:
            for text, target in zip(*(c.to_pylist() for c in batch.columns)):
                found = np.append(np.bincount(features(text).astype(np.int64), minlength=BUCKETS), 1)
                counts[1] += found
                counts[2] += found > 0
                if target:
                    counts[0] += found
        columns = [np.arange(BUCKETS + 1), *counts]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["bucket", "target", "raw", "documents"])

    parts = docs.select("text", "target").mapInArrow(count, "bucket long, target long, raw long, documents long")
    total = np.zeros((3, BUCKETS + 1))
    sums = parts.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in ("target", "raw", "documents")])
    for row in sums.collect():  # one row per bucket
        total[:, row["bucket"]] = row["target"], row["raw"], row["documents"]
    return total


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """What one occurrence of each bucket adds to a document's log weight.

    The target's counts are compared with those it would have at the raw corpus's rates.
    A bucket speaks against a document only as far as the choice of examples can't explain:
    two standard errors, by the number of examples expected to have it, are taken off. A quarter
    of one is taken off what speaks for a document, where small excesses by chance add up.
    """
    (target, raw, documents), (examples_seen, seen, _) = counts[:, :-1], counts[:, -1]
    expected = raw * (target.sum() / max(raw.sum(), 1))
    ratio = np.log((target + SMOOTHING) / (expected + SMOOTHING))
    error = 1 / np.sqrt(documents * (examples_seen / max(seen, 1)) + 1)
    return np.where(ratio < 0, np.minimum(ratio + 2 * error, 0), np.maximum(ratio - error / 4, 0))


def examples(labels: DataFrame, *, id_col: str, label_col: str, limit: int = MAX_EXAMPLES) -> DataFrame:
    """Up to ``limit`` ids of good examples, picked by hash."""
    good = labels.where((F.col(label_col) == 1) & F.col(id_col).isNotNull())
    return good.select(F.col(id_col).cast("long").alias("example")).distinct().orderBy(F.xxhash64("example")).limit(limit)


def fit(docs: DataFrame, labels: DataFrame, *, id_col: str, text_col: str, label_col: str) -> np.ndarray:
    """The log ratios per bucket, from the labelled good documents and all of ``docs``."""
    good = examples(labels, id_col=id_col, label_col=label_col)
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marked = named.join(F.broadcast(good), F.col("id") == F.col("example"), "left")  # at most MAX_EXAMPLES ids
    return log_ratios(count_features(marked.select("text", F.col("example").isNotNull().alias("target"))))


def gumbel(key: Column, seed: int = SEED) -> Column:
    """Standard Gumbel noise that depends on ``key`` only."""
    uniform = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(frame: DataFrame, column: str, k: int, *, bins: int = 4096) -> float:
    """The ``k``-th largest value of a column without nulls, by counting ever finer bins."""
    low, high = frame.agg(F.min(column), F.max(column)).first()
    value = F.col(column)
    while low < high:
        width = (high - low) / bins
        nth = F.least(F.floor((value - low) / width), F.lit(bins - 1)) if width > 0 else F.lit(0)
        counted = (
            frame.where(value.between(low, high))
            .groupBy(nth.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
            .orderBy(F.col("bin").desc())
            .collect()  # at most ``bins`` rows
        )
        for row in counted:
            if row["n"] >= k:
                break
            k -= row["n"]
        if (low, high) == (row["low"], row["high"]):
            break
        low, high = row["low"], row["high"]
    return high


def with_weights(docs: DataFrame, ratios: np.ndarray, *, text_col: str, name: str) -> DataFrame:
    """``docs`` and each row's log importance weight as column ``name``."""

    def weigh(batch: dict[str, list]) -> dict[str, list]:
        return batch | {name: [float(ratios[features(t).astype(np.int64)].sum()) for t in batch[text_col]]}

    schema = docs.withColumn(name, F.lit(0.0)).schema
    return map_batches(docs, schema, weigh)


def resample(
    docs: DataFrame,
    labels: DataFrame,
    *,
    size: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    prefix: str = "quality_",
) -> DataFrame:
    """``docs`` with ``log_weight``, ``key`` and ``keep`` columns, named with ``prefix``.

    The ``size`` rows with the largest keys are kept, by default as many as have odds of less
    than ``ODDS_AGAINST`` against them. Rows with equal keys, as repeated rows
    have, are kept or rejected together. A null or empty text has log weight 0 and speaks
    neither for nor against itself. An empty table stays empty.
    """
    weight, key, keep = (f"{prefix}{name}" for name in ("log_weight", "key", "keep"))
    ratios = fit(docs, labels, id_col=id_col, text_col=text_col, label_col=label_col)
    noise = gumbel(F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    weighed = kept(
        with_weights(docs, ratios, text_col=text_col, name=weight).withColumn(key, F.col(weight) + noise), "weights"
    )
    if size is None:
        size = weighed.where(F.col(weight) > -math.log(ODDS_AGAINST)).count()
    if size <= 0:
        return weighed.withColumn(keep, F.lit(False))
    least = kth_largest(weighed, key, size) if weighed.limit(1).count() else 0.0
    return weighed.withColumn(keep, F.col(key) >= least)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance weight, its sampling key and whether it is kept."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = resample(docs, table(spark, folder, "labels"), prefix="")
    return found.select("doc_id", "log_weight", "key", "keep")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that resampling keeps, with their columns as they were."""
    found = resample(docs, table(spark, folder, "labels"))
    return found.where("quality_keep").select(*[F.col(f"`{c}`") for c in docs.columns])

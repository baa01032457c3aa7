"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from
the Trenches", KDD 2013): every coordinate has its own learning rate, and the L1 penalty
keeps most weights at exactly zero, so that the trained model is a short list of weights
that is sent to all tasks. Features are words, neighbouring pairs and pairs with one word in
between; each counts once per text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import map_batches, table

BUCKETS = 1 << 20
#: The model is fitted on at most this many labelled texts, picked by hash.
MAX_EXAMPLES = 20_000
# A-Z become a-z; other ASCII characters than letters and digits separate words.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def features(text: str | None) -> np.ndarray:
    """The distinct feature buckets of a text; bucket 0 is in every text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()
    one = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))
    mixed = one * np.uint64(0x9E3779B97F4A7C15)
    pairs, skips = mixed[:-1] ^ one[1:], mixed[:-2] ^ (one[2:] << np.uint64(7))
    hashed = np.concatenate((mixed, pairs * np.uint64(0xC2B2AE3D27D4EB4F), skips * np.uint64(0x165667B19E3779F9)))
    return np.append(np.unique((hashed >> np.uint64(44)).astype(np.int64)) % (BUCKETS - 1) + 1, 0)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal settings: learning rate ``alpha`` and ``beta``, penalties, passes."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 12.0
    l2: float = 1.0
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0, shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def train(self, texts: list[np.ndarray], labels: list[int]) -> np.ndarray:
        """Weights of all buckets after ``epochs`` passes over the examples in order.

        The rarer label counts more, by the root of how much rarer it is: else the penalty
        leaves many of its texts just short of a probability of one half.
        """
        z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)
        ones = sum(labels)
        rarity = math.sqrt((len(labels) - ones) / ones) if 0 < ones < len(labels) else 1.0
        importance = (max(1 / rarity, 1.0), max(rarity, 1.0))
        for _ in range(self.epochs):
            for active, label in zip(texts, labels):
                w = self.weights(z[active], n[active])
                gradient = (probability(w.sum()) - label) * importance[label]
                rate = (np.sqrt(n[active] + gradient**2) - np.sqrt(n[active])) / self.alpha
                z[active] += gradient - rate * w
                n[active] += gradient**2
        return self.weights(z, n)


def probability(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def in_fold(id_: Column, folds: int) -> Column:
    """Whether a row is in the fold that no model learns from."""
    return F.coalesce(F.crc32(id_.cast("string").cast("binary")) % folds == 0, F.lit(False))


def fit(
    docs: DataFrame, labels: DataFrame, *, id_col: str, text_col: str, label_col: str, settings: Ftrl, limit: int
) -> dict[int, float]:
    """The non-zero weights by bucket.

    ``limit`` bounds the examples, so one task can go through them in order, as the method
    needs. Rows without a label or a text's id are not learnt from.
    """
    picked = (
        labels.select(F.col(id_col).cast("long").alias("example"), F.col(label_col).cast("int").alias("label"))
        .dropna()
        .dropDuplicates(["example"])
        .orderBy(F.xxhash64("example"))
        .limit(limit)
    )
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = named.join(F.broadcast(picked), F.col("id") == F.col("example"))  # at most ``limit`` ids

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(zlib.crc32(b"%d" % i), i, features(t), y) for b in batches for i, t, y in b.itertuples(index=False)]
        rows.sort(key=lambda r: r[:2])
        weights = settings.train([r[2] for r in rows], [r[3] for r in rows])
        used = np.flatnonzero(weights)
        yield pd.DataFrame({"bucket": used, "weight": weights[used]})

    model = texts.select("id", "text", "label").repartition(1).mapInPandas(train, "bucket long, weight double")
    return {row["bucket"]: row["weight"] for row in model.collect()}


def toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    folds: int = 5,
    settings: Ftrl = Ftrl(),
    limit: int = MAX_EXAMPLES,
) -> DataFrame:
    """``(id, held_out, score)`` per row: the probability that its text is toxic.

    One in ``folds`` rows, by id, is held out of the training. Null and empty texts get the
    model's score for a text without words. Other columns are ignored, and repeated rows
    give repeated results.
    """
    known = labels.where(~in_fold(F.col(id_col), folds))
    found = fit(docs, known, id_col=id_col, text_col=text_col, label_col=label_col, settings=settings, limit=limit)
    weights = np.zeros(BUCKETS, dtype=np.float32)
    weights[list(found)] = list(found.values())
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batch: dict[str, list]) -> dict[str, list]:
        return {"id": batch["id"], "score": [probability(shared.value[features(t)].sum()) for t in batch["text"]]}

    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_batches(named, "id long, score double", score).select("id", in_fold(F.col("id"), folds).alias("held_out"), "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and the label it predicts."""
    scored = toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return scored.select(
        F.col("id").alias("doc_id"), "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )

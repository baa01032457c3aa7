"""Language-model scores of texts from a subword unigram model over all segmentations.

The pieces are those of an existing subword vocabulary; how likely each one is, is counted on
the training texts. A word's probability sums over every way to cut it into pieces, with a
forward recursion in log space, so no single segmentation has to be right. Pieces never
span words: a text's probability is the product over its words and its end, and each distinct
word of the corpus is worked out once.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import kept, map_batches, table

#: Stands for the end of a text; no word can hold it.
END = "\n"
WORD_START = "▁"
SMOOTHING = 0.1
#: Fewer words than this can each make up more than one in ``FREQUENT`` of all tokens.
FREQUENT = 50_000
#: Longer words are never broadcast.
FREQUENT_WORD_BYTES = 64
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def vocabulary_file(path: str | None = None) -> str:
    """The subword vocabulary; by default the 32k one in the folder ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokens_of(text: Column) -> Column:
    """A text's words between ASCII white space, A-Z as a-z, and its end."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_append(F.array_remove(F.split(lowered, r"[\x20\x09-\x0D]+"), ""), F.lit(END))


@lru_cache(maxsize=1)
def _segmenter(path: str):
    """The vocabulary's own segmenter: gives first counts for the pieces of a word."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def piece_counts(words: DataFrame, path: str) -> dict[int, float]:
    """How often each piece occurs in the training texts; ``words`` are (word, c)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _segmenter(path)
        total = np.zeros(model.vocab_size(), dtype=np.int64)
        for batch in batches:
            found, times = (c.to_pylist() for c in batch.columns)
            cut = model.encode(found, num_threads=1)
            np.add.at(
                total,
                np.fromiter((p for pieces in cut for p in pieces), dtype=np.int64),
                np.repeat(np.array(times, dtype=np.int64), [len(pieces) for pieces in cut]),
            )
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "n"])

    counted = words.where((F.col("c") > 0) & (F.col("word") != END)).select("word", "c")
    totals = counted.mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return {row["piece"]: row["n"] for row in totals.collect()}  # at most one row per piece


def piece_scores(counts: dict[int, float], ends: int, path: str) -> dict[str, float]:
    """The natural log probability of each piece and of ``END``; together they make up one."""
    model = _segmenter(path)
    pieces = [p for p in range(model.vocab_size()) if not model.is_control(p) and not model.is_unknown(p)]
    total = ends + SMOOTHING + sum(counts.get(p, 0) + SMOOTHING for p in pieces)
    scores = {model.id_to_piece(p): math.log((counts.get(p, 0) + SMOOTHING) / total) for p in pieces}
    return scores | {END: math.log((ends + SMOOTHING) / total)}


def log_probability(word: str, scores: dict[str, float], longest: int) -> float:
    """The log of the summed probability of all ways to cut ``word`` into pieces.

    A character that is no piece of its own is spelled in bytes.
    """
    if word == END:
        return scores[END]
    text = WORD_START + word
    ways: list[list[float]] = [[] for _ in range(len(text) + 1)]
    ways[0] = [0.0]
    for start, into in enumerate(ways[:-1]):
        if not into:
            continue
        best = max(into)
        here = best if len(into) == 1 else best + math.log(sum([math.exp(w - best) for w in into]))
        if text[start] not in scores:
            spelled = sum(scores[f"<0x{b:02X}>"] for b in text[start].encode("utf-8", "surrogatepass"))
            ways[start + 1].append(here + spelled)
        for end in range(start + 1, min(start + longest, len(text)) + 1):
            score = scores.get(text[start:end])
            if score is not None:
                ways[end].append(here + score)
        ways[start] = []
    best = max(ways[-1])
    return best + math.log(sum(math.exp(w - best) for w in ways[-1]))


def word_scores(docs: DataFrame, path: str) -> DataFrame:
    """``(word, c, total, base, lattice)`` for each distinct token of ``docs`` (held, text).

    ``c`` counts training texts only. ``base`` is the log10 probability by whole words and
    ``lattice`` by pieces.
    """
    words = kept(
        docs.select("held", F.explode(tokens_of(F.col("text"))).alias("word"))
        .groupBy("word")
        .agg(F.count_if(~F.col("held")).alias("c"), F.count(F.lit(1)).alias("total")),
        "words",
    )
    tokens, distinct = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    ends = words.where(F.col("word") == END).agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0]
    scores = piece_scores(piece_counts(words, path), ends, path)
    longest = max(len(piece) for piece in scores if not piece.startswith("<0x"))
    below = tokens + SMOOTHING * (distinct + 1)

    def score(batch: dict[str, list]) -> dict[str, list]:
        return batch | {
            "base": [math.log10((c + SMOOTHING) / below) for c in batch["c"]],
            "lattice": [log_probability(w, scores, longest) / math.log(10) for w in batch["word"]],
        }

    return kept(map_batches(words, "word string, c long, total long, base double, lattice double", score), "word-scores")


def text_scores(
    docs: DataFrame, path: str, *, id_col: str = "doc_id", text_col: str = "text", folds: int = 10
) -> DataFrame:
    """``(id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` per row.

    One in ``folds`` documents, by id, is held out: the model learns from the others. Scores
    are log10 probabilities. A null or empty text has one token, its end. Rows that repeat an
    id or have none are each scored by themselves; those without one train the model. Other
    columns are ignored.
    """
    held = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))
    # Written once, so that a row has the same key each time it is read.
    named = kept(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).cast("long").alias("id"),
            held.alias("held"),
            F.col(text_col).alias("text"),
        ),
        "scored-texts",
    )
    scores = word_scores(named, path)
    all_tokens, trained = scores.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("c"), F.lit(0))).first()
    # Common words are looked up where the texts are read. By their definition they are
    # fewer than FREQUENT, so the broadcast is bounded; only rare words are shuffled.
    common = F.broadcast(
        scores.where((F.col("total") * FREQUENT > all_tokens) & (F.octet_length("word") <= FREQUENT_WORD_BYTES))
    )
    tokens = named.select("row", "id", "held", F.explode(tokens_of(F.col("text"))).alias("word"))

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("row", "id", "held").agg(
            F.count(F.lit(1)).alias("n_tokens"),
            F.count_if(F.col("c") > 0).alias("n_known"),
            F.sum("base").alias("base"),
            F.sum("lattice").alias("lattice"),
        )

    often = summed(tokens.join(common, "word"))
    seldom = summed(tokens.join(common.select("word"), "word", "left_anti").join(scores.drop("total"), "word"))
    return (
        often.unionByName(seldom)
        .groupBy("row", "id", "held")
        .agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "lattice")])
        .select(
            "id",
            F.col("held").alias("held_out"),
            "n_tokens",
            "n_known",
            F.lit(trained).cast("long").alias("train_tokens"),
            F.col("base").alias("base_score"),
            F.col("lattice").alias("score"),
        )
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under the piece model and under whole words."""
    return text_scores(table(spark, folder, "documents"), vocabulary_file()).withColumnRenamed("id", "doc_id")

"""Packing tokenized documents into training sequences of a fixed length.

The plan is made over the histogram of piece lengths, not over pieces: best fit decreasing
fills one sequence after another from the lengths that are left, and repeats a sequence's
pattern as often as the counts allow. The plan's size depends on the sequence length only.
Pieces then take the planned slots by their rank among the pieces of equal length. Pieces as
long as a sequence need no partner, so they are neither ranked nor shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from revlens.llm.common import kept, map_batches, table
from revlens.llm.tokens import ID_TYPE, document_ids, tokenizer_file

SEQUENCE_TOKENS = 1024
#: Pieces of one length are ranked in independent parts of about this many.
PART_PIECES = 20_000


def piece_bounds(n_tokens: int, size: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: all ``size`` long but perhaps the first."""
    first = n_tokens % size or min(n_tokens, size)
    return [(0, first), *((start, size) for start in range(first, n_tokens, size))]


def token_pieces(
    docs: DataFrame,
    path: str,
    *,
    size: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """``(id, piece, start, length, ids_crc32)``: every document's pieces, end id included; also
    their token ``ids`` if wanted, as unsigned integers of two bytes each."""
    names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def cut(batch: dict[str, list]) -> dict[str, list]:
        rows = []
        for id_, ids in zip(batch["id"], document_ids(batch["text"], path)):
            narrow = np.frombuffer(ids, ID_TYPE)
            wide = narrow.astype("<u4")
            for piece, (start, length) in enumerate(piece_bounds(len(wide), size)):
                part = slice(start, start + length)
                rows.append((id_, piece, start, length, zlib.crc32(wide[part]), narrow[part].tobytes()))
        return dict(zip(names, map(list, zip(*rows)))) if rows else {name: [] for name in names}

    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return map_batches(named, schema, cut)


@dataclass(frozen=True)
class Run:
    """``repeats`` sequences from ``sequence`` on, each with ``each`` pieces of ``length`` from
    ``offset`` on; they take the pieces of that length from rank ``rank`` on."""

    length: int
    rank: int
    sequence: int
    repeats: int
    each: int
    offset: int


def plan(counts: dict[int, int], size: int) -> list[Run]:
    """Slots for ``counts[length]`` pieces of each length in as few sequences as best fit finds."""
    left = {length: n for length, n in sorted(counts.items(), reverse=True) if n}
    taken = dict.fromkeys(left, 0)
    runs, sequence = [], 0
    while left:
        room, pattern = size, []
        for length, n in left.items():  # longest first: what fits the room best
            each = min(n, room // length)
            if each:
                pattern.append((length, each, size - room))
                room -= each * length
            if not room:
                break
        repeats = min(left[length] // each for length, each, _ in pattern)
        for length, each, offset in pattern:
            runs.append(Run(length, taken[length], sequence, repeats, each, offset))
            taken[length] += each * repeats
            left[length] -= each * repeats
            if not left[length]:
                del left[length]
        sequence += repeats
    return runs


def ranked(pieces: DataFrame, part_pieces: int = PART_PIECES) -> DataFrame:
    """``pieces`` with ``rank``, from 0 without gaps among the pieces of equal length.

    ``row`` tells the pieces apart. A length is ranked in as many parts as its count asks for,
    and the parts' own counts put them in a row.
    """
    # A row per length, of which there are no more than tokens in a sequence.
    parts = pieces.groupBy("length").agg(F.ceil(F.count(F.lit(1)) / part_pieces).alias("parts"))
    marked = pieces.join(F.broadcast(parts), "length").withColumn("part", F.pmod(F.xxhash64("row"), "parts")).drop("parts")
    own = Window.partitionBy("length", "part").orderBy("row")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        marked.groupBy("length", "part")
        .count()
        .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    )
    return (
        marked.withColumn("own", F.row_number().over(own) - 1)
        .join(firsts, ["length", "part"])
        .withColumn("rank", F.col("first") + F.col("own"))
        .drop("part", "own", "first")
    )


def packed(pieces: DataFrame, *, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of their slots.

    ``pieces`` need a ``length`` (1 to ``size``) and a ``row`` number of their own, and should be
    stored: they are read several times. Sequences are filled from offset 0 without gaps.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most size rows
    counts.pop(size, None)
    runs = sorted(plan(counts, size), key=lambda r: (r.length, r.rank))
    length, rank, sequence, repeats, each, offset = (
        np.array([getattr(r, name) for r in runs], dtype=np.int64)
        for name in ("length", "rank", "sequence", "repeats", "each", "offset")
    )
    longest_run = np.int64(1) << 50
    starts = length * longest_run + rank
    shared = max((r.sequence + r.repeats for r in runs), default=0)
    kept_columns = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own_length, own_rank = (batch[name].to_numpy() for name in ("length", "rank"))
            of = np.searchsorted(starts, own_length * longest_run + own_rank, "right") - 1
            nth = own_rank - rank[of]
            columns = {name: batch[name] for name in kept_columns}
            columns["sequence_id"] = pa.array(sequence[of] + nth % repeats[of])
            columns["offset"] = pa.array(offset[of] + nth // repeats[of] * own_length)
            yield pa.RecordBatch.from_pydict(columns)

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    partnered = ranked(pieces.where(F.col("length") < size)).select(*pieces.columns, "rank").mapInArrow(place, schema)
    full = pieces.where(F.col("length") == size)
    return partnered.unionByName(full.withColumn("sequence_id", F.col("row") + shared).withColumn("offset", F.lit(0).cast("long")))


def pack_documents(docs: DataFrame, path: str, *, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Every document's pieces with their places in sequences of at most ``size`` tokens, and
    their token ``ids`` if wanted: a sequence is its pieces' ids in the order of ``offset``, each
    an unsigned integer of two bytes (``numpy.frombuffer(ids, ID_TYPE)``).

    Only documents longer than a sequence are cut. A null or empty text is a single end id.
    Repeated rows and rows without an id are packed like any others; other columns are
    ignored. An empty table gives no rows.
    """
    pieces = token_pieces(docs, path, size=size, with_ids=with_ids).withColumn("row", F.monotonically_increasing_id())
    found = packed(kept(pieces, "pieces"), size=size).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * with_ids)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file())

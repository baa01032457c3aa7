"""Remove long passages that occur more than once, anywhere in a collection, byte for byte.

Suffix arrays find the repeats. Suffixes that are equal for long stand next to each other in
sorted order, and their common prefixes tell how far they agree. An array over all texts
would not fit one machine, so texts are dealt to shards such that any two equal passages of
``length`` bytes meet in one:

1. Every passage of ``length`` bytes is known by the smallest hash among its shorter runs of
   bytes. Neighbouring passages mostly share it, so a text falls into stretches with one key
   each, and equal passages have equal keys.
2. Equal stretches are collapsed first. One that occurs at several places is repeated as a whole,
   however many copies there are.
3. Different stretches with the same key go to the same shard. Its suffix array is built by
   induced sorting (Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix
   Array Construction", 2011), and common prefixes are computed in text order (Kärkkäinen,
   Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
4. A key with very many different stretches, as around a line that many texts share, is split:
   its stretches are cut anew by longer runs of bytes, which tell more passages apart. Runs as long
   as the passages leave one stretch for each key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import kept, map_batches, table

PASSAGE_BYTES = 400
#: A key with more different stretches than this is split.
CROWDED = 100
#: A shard is sorted when it has this many bytes; it ends with a whole key.
SHARD_BYTES = 1 << 20
#: A filter of keys has at most so many bits. It is broadcast, with 16 MB for any number of keys.
FILTER_BITS = 1 << 27
#: Parts the stretches of a shard. UTF-8 uses neither this byte nor the next.
_PART = b"\xfe"
_AFTER_ALL = b"\xff"


def _run_hashes(text: np.ndarray, run: int) -> np.ndarray:
    """A hash of every run of ``run`` bytes, put together from runs of 1, 2, 4, ... bytes."""
    power, width = np.uint64(0x9E3779B97F4A7C15), 1
    part, made, done = text.astype(np.uint64) + np.uint64(1), None, 0
    while True:
        if run & width:
            made = part if made is None else made[: len(part) - done] * power + part[done:]
            done += width
        if done == run:
            break
        part = part[:-width] * power + part[width:]
        with np.errstate(over="ignore"):
            power, width = power * power, width * 2
    made = made[: len(text) - run + 1]
    made = (made ^ made >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return made ^ made >> np.uint64(32)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    blocks = np.append(values, np.full(-len(values) % width, ~np.uint64(0))).reshape(-1, width)
    to_left = np.minimum.accumulate(blocks, axis=1).ravel()
    to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_right[:n], to_left[width - 1 : width - 1 + n])


def stretches(text: bytes, length: int, run: int) -> list[tuple[int, int, int, bytes]]:
    """``(start, passages, key, digest)``: the text's passages of ``length`` bytes in stretches
    that share the place of their smallest hash. A stretch holds the bytes of all its passages."""
    if len(text) < length:
        return []
    hashes = _run_hashes(np.frombuffer(text, np.uint8), run)
    # The first of equally small hashes counts, so the place goes into the lower half.
    half = np.uint64(32)
    placed = hashes >> half << half | np.arange(len(hashes), dtype=np.uint64)
    smallest = _lowest(placed, length - run + 1) & np.uint64(0xFFFFFFFF)
    starts = np.append(0, np.flatnonzero(smallest[1:] != smallest[:-1]) + 1)
    sizes = np.diff(np.append(starts, len(smallest)))
    keys = hashes[smallest[starts].astype(np.int64)].view(np.int64)
    return [
        (start, n, key, xxhash.xxh3_128_digest(text[start : start + n + length - 1]))
        for start, n, key in zip(starts.tolist(), sizes.tolist(), keys.tolist())
    ]


def _induced(text: bytes | list[int], seeds_in_order: list[int], symbols: int) -> list[int]:
    """All suffixes in order, from the order of those at leftmost-smaller places.

    A suffix is larger or smaller than the next one, shorter by a symbol. Going up through the
    sorted suffixes puts the larger ones into place right after what they begin with, going
    down then does so for the smaller ones.
    """
    larger: list[list[int]] = [[] for _ in range(symbols)]
    smaller: list[list[int]] = [[] for _ in range(symbols)]
    seeds: list[list[int]] = [[] for _ in range(symbols)]
    for at in seeds_in_order:
        seeds[text[at]].append(at)
    larger[text[-1]].append(len(text) - 1)
    for symbol in range(symbols):
        for at in larger[symbol]:  # grows meanwhile
            if at and text[at - 1] >= symbol:
                larger[text[at - 1]].append(at - 1)
        for at in seeds[symbol]:
            larger[text[at - 1]].append(at - 1)
    for symbol in reversed(range(symbols)):
        for at in smaller[symbol]:  # grows meanwhile
            if at and text[at - 1] <= symbol:
                smaller[text[at - 1]].append(at - 1)
        for at in reversed(larger[symbol]):
            if at and text[at - 1] < symbol:
                smaller[text[at - 1]].append(at - 1)
    return [at for up, down in zip(larger, smaller) for part in (up, reversed(down)) for at in part]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` in order; a suffix comes before its extensions.

    Bytes must be below 255, other symbols are numbers from 0 up.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    step = np.sign(np.diff(text.astype(np.int64)))
    changes = np.where(step != 0, np.arange(n - 1), n - 1)
    rises = np.append(step, -1)[np.append(np.minimum.accumulate(changes[::-1])[::-1], n - 1)] > 0
    seeds = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    order = np.arange(len(seeds))
    if len(seeds) > 1:
        width = 1 if text.dtype == np.uint8 else 4
        packed = text.astype(">u4").tobytes() if width == 4 else text.tobytes()
        end = _AFTER_ALL * width
        bounds = zip((seeds * width).tolist(), ((seeds[1:] + 1) * width).tolist())
        parts = [packed[a:b] for a, b in bounds] + [packed[seeds[-1] * width :] + end]
        # Where one part begins another, the longer one is smaller, but the text's end comes first.
        in_order = sorted(set(parts), key=lambda part: part[:-width] if part.endswith(end) else part + end)
        names = {part: name for name, part in enumerate(in_order)}
        reduced = np.fromiter(map(names.__getitem__, parts), np.int64, len(parts))
        order = np.argsort(reduced) if len(names) == len(parts) else suffix_array(reduced)
    symbols = text.tobytes() if text.dtype == np.uint8 else text.tolist()
    return np.array(_induced(symbols, seeds[order].tolist(), int(text.max()) + 1))


def common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place of a text of bytes, the suffix sorted before it (-1: none) and how many
    bytes both share.

    The common prefix at a place is that of the place before without its first byte, unless the
    bytes ahead of the two differ. Only there are bytes compared.
    """
    n = len(text)
    before = np.full(n, -1)
    before[suffixes[1:]] = suffixes[:-1]
    padded = text.tobytes() + _AFTER_ALL * 8
    words = np.ndarray(n + 1, "<u8", padded, strides=(1,))
    places = np.arange(n)
    compared = (before > 0) & (places > 0)
    compared[compared] = text[places[compared] - 1] == text[before[compared] - 1]
    fresh = np.flatnonzero(~compared & (before >= 0))
    reach = np.zeros(n, dtype=np.int64)  # the end of the common prefix
    here, there, of = fresh.copy(), before[fresh], fresh
    while len(of):
        differ = words[here] ^ words[there]
        ended = differ != 0
        equal = (differ[ended].view(np.uint8).reshape(-1, 8) != 0).argmax(axis=1)
        reach[of[ended]] = here[ended] + equal
        here, there, of = here[~ended] + 8, there[~ended] + 8, of[~ended]
    return before, np.maximum(np.maximum.accumulate(reach) - places, 0)


def _runs(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return [{"first": a, "last": b - 1} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


def repeats_in_shard(texts: list[bytes], length: int) -> list[list[dict[str, int]]]:
    """For each text, which of its passages of ``length`` bytes occur elsewhere in the shard."""
    joined = np.frombuffer(_PART.join(texts) + _PART, np.uint8)
    before, shared = common_prefixes(joined, suffix_array(joined))
    found = shared >= length
    found[before[found]] = True
    ends = np.cumsum([len(t) + 1 for t in texts])
    return [_runs(found[end - 1 - len(t) : end - length]) for t, end in zip(texts, ends.tolist())]


_RUNS = "runs array<struct<first: long, last: long>>"


def _cut(texts: DataFrame, length: int, run: int) -> DataFrame:
    """``(id, start, passages, key, digest)`` of every stretch."""

    def cut(batch: dict[str, list]) -> dict[str, list]:
        rows = [(id_, *found) for id_, text in zip(batch["id"], batch["text"]) for found in stretches(text, length, run)]
        names = ("id", "start", "passages", "key", "digest")
        return dict(zip(names, zip(*rows))) if rows else {name: [] for name in names}

    return map_batches(texts, "id binary, start long, passages long, key long, digest binary", cut)


def may_match(frame: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``frame`` with ``may_match``, which is false only where ``column`` is not among ``keys``.

    Most texts have no part in a join with what was found. A bit for the hash of each key tells
    nearly all of them, so they needn't be shuffled.
    """
    place = F.pmod(F.xxhash64(column), F.lit(min(FILTER_BITS, 16 * keys.count() + 1)))
    part, position = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bits = keys.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(position).alias("bits"))
    byte = F.conv(F.hex(F.substr("bits", F.shiftright(position, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = frame.withColumn("part", part).join(F.broadcast(bits), "part", "left")
    return found.select(*frame.columns, F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False)).alias("may_match"))


def _among(frame: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows of ``frame`` whose ``column`` is among ``keys``."""
    return may_match(frame, keys, column).where("may_match").drop("may_match").join(keys, column)


def _texts_of(picked: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """``(key, digest, text)``: the bytes of the picked stretches, taken from their texts."""
    wanted = kept(
        picked.groupBy("at.id").agg(F.collect_list(F.struct("at.start", "at.passages", "key", "digest")).alias("wanted")),
        "wanted-stretches",
    )

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # copies of one text come one after another
        for batch in batches:
            rows = []
            for id_, text, of_text in zip(*(c.to_pylist() for c in batch.columns)):
                if id_ not in seen:
                    seen = {id_}
                    rows += [(w["key"], w["digest"], text[w["start"] : w["start"] + w["passages"] + length - 1]) for w in of_text]
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                list(map(pa.array, columns, (pa.int64(), pa.binary(), pa.binary()))), names=["key", "digest", "text"]
            )

    likely = may_match(texts, wanted, "id").where("may_match")
    found = likely.join(wanted.hint("merge"), "id").select("id", "text", "wanted")
    return found.mapInArrow(take, "key long, digest binary, text binary")


def _shared_passages(found: DataFrame, length: int) -> DataFrame:
    """``(digest, runs)``: the passages that different stretches with the same key share."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: dict[bytes, bytes] = {}
        size, last = 0, None

        def sorted_shard() -> pa.RecordBatch:
            repeats = repeats_in_shard(list(shard.values()), length) if shard else []
            rows = [(digest, runs) for digest, runs in zip(shard, repeats) if runs]
            runs_type = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
            return pa.RecordBatch.from_arrays(
                [pa.array([d for d, _ in rows], pa.binary()), pa.array([r for _, r in rows], runs_type)], names=["digest", "runs"]
            )

        for batch in batches:
            for key, digest, text in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SHARD_BYTES and key != last:
                    yield sorted_shard()
                    shard, size = {}, 0
                size, last = size + len(text), key
                shard[digest] = text  # one more copy from another task changes nothing
        yield sorted_shard()

    return found.repartition("key").sortWithinPartitions("key").mapInArrow(search, f"digest binary, {_RUNS}")


def repeated_passages(texts: DataFrame, length: int, run: int, crowded: int = CROWDED) -> DataFrame:
    """``(id, runs)``: from which to which start the passages of ``length`` bytes in each text
    occur elsewhere. Runs may overlap; texts without any are left out.

    ``texts`` has ``(id, text)``, both binary; equal texts share an id and count as copies.
    """
    cut = kept(_cut(texts, length, run), "stretches")
    # Most keys occur once. Nothing equals a passage of theirs, so their stretches can stay where they are.
    recurring = kept(cut.groupBy("key").count().where("count > 1").select("key"), "recurring-keys")
    distinct = kept(
        may_match(cut, recurring, "key")
        .where("may_match")
        .groupBy("key", "digest")
        .agg(F.count(F.lit(1)).alias("places"), F.min(F.struct("id", "start", "passages")).alias("at")),
        "distinct-stretches",
    )
    several = kept(distinct.groupBy("key").count().where("count > 1"), "shared-keys")
    # Runs as long as the passages can't be told apart any further.
    meeting = _among(distinct, several.where((F.col("count") <= crowded) | F.lit(run == length)).select("key"), "key")
    copied = distinct.where("places > 1").select(
        "digest", F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.col("at.passages") - 1).alias("last"))).alias("runs")
    )
    found = copied.unionByName(_shared_passages(_texts_of(meeting, texts, length), length))
    if run < length and not (dense := several.where(F.col("count") > crowded).select("key")).isEmpty():
        # A stretch may come from several tasks, which must not look like several places.
        crowd = _texts_of(_among(distinct, dense, "key"), texts, length).dropDuplicates(["digest"])
        crowd = kept(crowd.select(F.col("digest").alias("id"), "text"), "crowded-stretches")
        deeper = repeated_passages(crowd, length, (run + length + 1) // 2, crowded)
        found = found.unionByName(deeper.withColumnRenamed("id", "digest"))
    runs = kept(found, "repeated-stretches")
    return (
        _among(cut.select("id", "start", "digest"), runs, "digest")
        .select("id", "start", F.explode("runs").alias("run"))
        .select("id", (F.col("start") + F.col("run.first")).alias("first"), (F.col("start") + F.col("run.last")).alias("last"))
        .groupBy("id")
        .agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    )


def covered(runs: list[dict[str, int]] | None, length: int) -> list[tuple[int, int]]:
    """The bytes that passages starting within ``runs`` cover, as ranges that don't touch."""
    ranges: list[tuple[int, int]] = []
    for start, end in sorted((r["first"], r["last"] + length) for r in runs or ()):
        if ranges and start <= ranges[-1][1]:
            start, end = ranges[-1][0], max(end, ranges.pop()[1])
        ranges.append((start, end))
    return ranges


def without_repeats(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = PASSAGE_BYTES,
    crowded: int = CROWDED,
) -> DataFrame:
    """``(id, n_bytes, removed, kept)`` of every row: which ranges of bytes are covered by
    passages of ``length`` bytes that also start anywhere else, and the bytes that remain.

    All copies of a passage go, in the same text too. Null texts are empty, rows that
    repeat an id are texts of their own, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    named = docs.select(F.col(id_col).cast("long").alias("row_id"), F.unhex(F.md5(text)).alias("id"), text.alias("text"))
    runs = kept(repeated_passages(named.select("id", "text"), length, max(1, length // 4), crowded), "repeated-passages")

    def remove(batch: dict[str, list]) -> dict[str, list]:
        ranges = [covered(runs, length) for runs in batch["runs"]]
        left = []
        for text, gone in zip(batch["text"], ranges):
            starts, ends = [0, *(b for _, b in gone)], [*(a for a, _ in gone), len(text)]
            left.append(b"".join(text[a:b] for a, b in zip(starts, ends)))
        return {
            "id": batch["row_id"],
            "n_bytes": [len(t) for t in batch["text"]],
            "removed": [[{"start": a, "end": b} for a, b in gone] for gone in ranges],
            "kept": left,
        }

    marked = may_match(named, runs, "id")
    joined = marked.where("may_match").join(runs.hint("merge"), "id", "left").select("row_id", "text", "runs")
    whole = marked.where(~F.col("may_match")).select("row_id", "text", F.lit(None).cast(runs.schema["runs"].dataType).alias("runs"))
    return map_batches(joined.unionByName(whole), "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary", remove)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with how much of it is repeated elsewhere, and a digest of the rest."""
    return without_repeats(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

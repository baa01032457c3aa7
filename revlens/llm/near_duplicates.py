"""Near-duplicate documents by SimHash, linked with a generalised pigeonhole search.

Each text becomes a 64-bit fingerprint: a bit is set when more than half of the text's word
shingles have it set in their hash. Two texts are linked when their fingerprints differ in
at most ``max_bits`` bits, and a group is everything reachable over links.

Finding the links (after Qin et al., "GPH: Similarity Search in Hamming Space", ICDE 2018):

1. Equal fingerprints are collapsed first, so copies cost one row however many there are.
2. Bits that vary together are put into the same partition, from bit counts over all
   fingerprints.
3. Every partition gets its own threshold. The thresholds add up to
   ``max_bits - partitions + 1``, which guarantees that any linked pair is within the
   threshold of some partition. Dynamic programming picks the cheapest split by the
   estimated number of candidates and probes.
4. Fingerprints meet through the value of a partition (and its neighbours up to the
   threshold); every candidate pair is verified on all 64 bits.

A partition value shared by very many fingerprints, as in a large group of near copies,
would yield all pairs of them. Its fingerprints are linked exactly in another way: two
fingerprints differ in at most two bits just when some 64-bit value is within one bit of
both, and at most 65 fingerprints are that close to any one value.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import kept, map_batches, table, work_folder
from revlens.operators.components import star_forest

BITS = 64
SEED = 42
#: From this many fingerprints on, a partition value's pairs are not enumerated.
DENSE_BUCKET = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text as a signed 64-bit integer; 0 for a text without words.

    Words are separated by ASCII white space, A-Z count as a-z, and repeated shingles count
    each time. A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingle_words = 1
    n = len(words) - shingle_words + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8", count=n)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, 8192):
        block = hashes[start : start + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(id, fp)`` of every row."""
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_batches(
        named,
        "id long, fp long",
        lambda b: {"id": b["id"], "fp": [fingerprint(t, shingle_words) for t in b["text"]]},
    )


def bit_counts(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how many have bits i and j both set."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        together, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            together += bits.T @ bits
            rows += len(values)
        cells = np.append(together.ravel(), rows).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(cells), dtype=np.int64)), pa.array(cells)], names=["cell", "n"]
        )

    counted = fingerprints.select("fp").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = np.zeros(BITS * BITS + 1)
    for row in counted.collect():  # one row per pair of bits, whatever the input
        cells[row["cell"]] = row["n"]
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def correlated_partitions(rows: int, together: np.ndarray, partitions: int) -> list[list[int]]:
    """Bits dealt to equally large partitions, the most correlated ones together."""
    share = together / max(rows, 1)
    p = np.diag(share)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    correlation = np.abs(share - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(correlation, 0)
    left, dealt = set(range(BITS)), []
    for k in range(partitions):
        size = math.ceil(len(left) / (partitions - k))
        group = [max(left, key=lambda b: (correlation[b, sorted(left)].sum(), -b))]
        left.remove(group[0])
        while len(group) < size:
            nearest = max(left, key=lambda b: (correlation[b, group].sum(), -b))
            group.append(nearest)
            left.remove(nearest)
        dealt.append(sorted(group))
    return dealt


def chance_within(rows: int, together: np.ndarray, bits: list[int], threshold: int) -> float:
    """Estimated share of fingerprint pairs that differ in at most ``threshold`` of ``bits``.

    The number of differing bits is taken as binomial, with the mean and variance that the
    bit counts give.
    """
    if threshold < 0:
        return 0.0
    both = together[np.ix_(bits, bits)] / max(rows, 1)
    p = np.diag(both)
    only, neither = p[:, None] - both, 1 - p[:, None] - p[None, :] + both
    differ = 2 * p * (1 - p)
    joint = 2 * (both * neither + only * only.T)
    np.fill_diagonal(joint, differ)
    mean = differ.sum()
    variance = joint.sum() - mean**2
    if mean <= 0:
        return 1.0
    q = min(max(1 - variance / mean, 1 / len(bits)), 1 - 1e-9)
    trials = max(mean / q, threshold + 1e-9)
    return min(
        1.0,
        sum(
            math.exp(
                math.lgamma(trials + 1) - math.lgamma(d + 1) - math.lgamma(trials - d + 1)
                + d * math.log(q) + (trials - d) * math.log1p(-q)
            )
            for d in range(threshold + 1)
        ),
    )


def allocate_thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds from -1 up, one per partition and adding up to ``total``, of least cost.

    ``costs[i][t + 1]`` is the cost of threshold ``t`` in partition ``i``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for of in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, more in enumerate(of, start=-1):
                if spent + t not in reached or cost + more < reached[spent + t][0]:
                    reached[spent + t] = (cost + more, [*chosen, t])
        best = reached
    return best[total]


def search_plan(rows: int, together: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """Partitions with their thresholds, for the cheapest number of partitions."""
    plans = []
    for m in range(1, max_bits + 2):
        parts = correlated_partitions(rows, together, m)
        costs = []
        for bits in parts:
            probes = [0.0, *(sum(math.comb(len(bits), d) for d in range(t + 1)) for t in range(max_bits + 1))]
            costs.append(
                [rows * probes[t + 1] + rows**2 / 2 * chance_within(rows, together, bits, t) for t in range(-1, max_bits + 1)]
            )
        cost, thresholds = allocate_thresholds(costs, max_bits - m + 1)
        plans.append((cost, [(bits, t) for bits, t in zip(parts, thresholds) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _flips(bits: list[int], radius: int) -> list[int]:
    masks = [0]
    for _ in range(radius):
        masks = sorted({m ^ (1 << b) if not m >> b & 1 else m for m in masks for b in bits} | set(masks))
    return [_signed(m) for m in masks]


def _near(column, masks: list[int]):
    return F.explode(F.transform(F.array(*[F.lit(m) for m in masks]), lambda m: column.bitwiseXOR(m)))


def links(prints: DataFrame, max_bits: int, *, dense_bucket: int = DENSE_BUCKET) -> DataFrame:
    """``(src, dst)``: edges that connect the same fingerprints as all pairs within
    ``max_bits`` (0 to 2) would.

    ``prints`` holds distinct ``fp`` with a ``node`` id each.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("fingerprints can be linked at 0, 1 or 2 differing bits")
    rows, together = bit_counts(prints)
    plan = search_plan(rows, together, max_bits)

    def keyed(radius_of) -> DataFrame:
        frames = []
        for part, (bits, threshold) in enumerate(plan):
            mask = F.lit(_signed(sum(1 << b for b in bits)))
            own = F.col("fp").bitwiseAND(mask)
            radius = radius_of(threshold)
            key = _near(own, _flips(bits, radius)) if radius else own
            frames.append(prints.select(F.lit(part).alias("part"), key.alias("key"), "fp", "node"))
        made = frames[0]
        for frame in frames[1:]:
            made = made.unionByName(frame)
        return made

    index, probes = keyed(lambda t: 0), keyed(lambda t: t)
    # Bucket sizes go through files: both join sides then come straight from a shuffle, and
    # a hot value's partition can be split.
    dense = kept(
        index.groupBy("part", "key").count().where(F.col("count") > dense_bucket).select("part", "key"), "dense-buckets"
    )
    other = probes.select("part", "key", F.col("fp").alias("fp2"), F.col("node").alias("node2"))
    apart = F.bit_count(F.col("fp").bitwiseXOR(F.col("fp2")))
    sparse = (
        index.join(dense, ["part", "key"], "left_anti")
        .join(other, ["part", "key"])
        .where((F.col("fp") < F.col("fp2")) & (apart <= max_bits))
        .select(F.col("node").alias("src"), F.col("node2").alias("dst"))
    )
    crowded = probes.join(dense, ["part", "key"], "left_semi").select("fp", "node").distinct()
    # For two bits both fingerprints are one bit from a shared value; for one bit the pair
    # meets at either of its own fingerprints, which the check below keeps apart from two.
    within = crowded.select("fp", "node", _near(F.col("fp"), _flips(list(range(BITS)), min(max_bits, 1))).alias("value"))
    met = within.groupBy("value").agg(F.collect_list(F.struct("fp", "node")).alias("all")).where(F.size("all") > 1)
    if max_bits == 2:
        centre = F.element_at("all", 1)
    else:
        centre = F.element_at(F.filter("all", lambda x: x["fp"] == F.col("value")), 1)
        met = met.where(F.exists("all", lambda x: x["fp"] == F.col("value")))
    near_value = (
        met.select(centre["node"].alias("src"), F.explode("all.node").alias("dst")).where(F.col("src") != F.col("dst"))
    )
    return sparse.unionByName(near_value)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
    dense_bucket: int = DENSE_BUCKET,
) -> DataFrame:
    """``(id, fp, component_id)`` per row: its fingerprint and the smallest id of its group.

    Null and blank texts have fingerprint 0 and are linked like any other. A row whose id is
    null keeps a null id and joins no other row's label. Rows that repeat an id each get the
    label of their own text. Other columns are ignored.
    """
    spark = docs.sparkSession
    marked = kept(with_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    prints = kept(
        marked.where(F.col("id").isNotNull()).groupBy("fp").agg(F.min("id").alias("node")), "distinct-fingerprints"
    )
    edges = links(prints, max_bits, dense_bucket=dense_bucket)
    stars = star_forest(edges, work_folder(spark, "near-duplicates"))
    labels = kept(
        prints.join(stars, F.col("node") == F.col("src"), "left").select(
            "fp", F.coalesce("dst", "node").alias("component_id")
        ),
        "near-duplicate-labels",
    )
    return marked.join(labels, "fp", "left").select("id", "fp", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its 16-digit fingerprint and its near-duplicate group."""
    return near_duplicate_groups(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without near copies: of each group the row with the smallest id stays.

    Rows are told apart by a key of their own, so one row of a group stays also when ids are
    repeated or missing.
    """
    keyed = kept(docs.withColumn("__row", F.monotonically_increasing_id()), "keyed-documents")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")).alias("first")
    groups = near_duplicate_groups(keyed, id_col="__row").select(F.col("id").alias("__row"), "component_id")
    stay = groups.join(keyed.select("__row", "doc_id"), "__row").groupBy("component_id").agg(first)
    return keyed.join(stay.select("first.__row"), "__row", "left_semi").select(*docs.columns)

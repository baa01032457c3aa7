"""Benchmark passages in training documents, found with a positional inverted index.

The index stores where in the documents each term of the benchmark occurs. Every run of
``window`` words of a benchmark item is looked up through its two rarest terms: their
postings, shifted by the terms' places in the item, must agree on where the item would
start. The few places that do are compared word for word with the document.

Everything here is DataFrame operations: no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import kept, table

#: Terms are broadcast to the scan of the documents up to this many bytes, else shuffled.
BROADCAST_BYTES = 32 * 1024 * 1024
#: Longer items are looked up in parts of so many windows.
PART_WINDOWS = 500
#: An item may be in a document if so many of so many of its rarest terms are close together there.
NEAR_TERMS, NEAR_AMONG = 6, 12
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text: runs of digits, letters and non-ASCII characters, A-Z as a-z."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _small(frame: DataFrame, text: str) -> DataFrame:
    """``frame``, marked for broadcast only when its measured size allows it."""
    size = frame.agg(F.sum(F.octet_length(text) + 48)).first()[0] or 0
    return F.broadcast(frame) if size <= BROADCAST_BYTES else frame


@dataclass(frozen=True)
class PostingIndex:
    """``terms`` (term, term_id, frequency) and ``postings`` (term_id, id, place)."""

    terms: DataFrame
    postings: DataFrame


def build_index(docs: DataFrame, vocabulary: DataFrame) -> PostingIndex:
    """Store the postings of all ``vocabulary`` terms in ``docs`` (id, text)."""
    terms = kept(
        vocabulary.select("term").distinct().withColumn("term_id", F.monotonically_increasing_id()), "index-terms"
    )
    tokens = docs.select("id", F.posexplode(words_of(F.col("text"))).alias("place", "term"))
    postings = kept(tokens.join(_small(terms, "term"), "term").select("term_id", "id", "place"), "index-postings")
    frequency = postings.groupBy("term_id").agg(F.count(F.lit(1)).alias("frequency"))
    return PostingIndex(kept(terms.join(frequency, "term_id"), "index-frequencies"), postings)


def _items(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """``(item_key, item_id, item)``: each different item with its words and a key of its own.

    A long item comes in parts that hold ``PART_WINDOWS`` windows each, so no row grows with it.
    """
    words = items.select(F.col(id_col).alias("item_id"), words_of(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    windows = F.greatest(F.size("words") - window + 1, F.lit(1))
    parts = words.distinct().select("*", F.explode(F.sequence(F.lit(0), windows - 1, F.lit(PART_WINDOWS))).alias("part"))
    part = F.slice("words", F.col("part") + 1, F.least(F.lit(PART_WINDOWS), windows - F.col("part")) + window - 1)
    return parts.select("item_id", part.alias("item")).withColumn("item_key", F.monotonically_increasing_id())


def anchored_windows(items: DataFrame, terms: DataFrame, window: int) -> DataFrame:
    """``(item_key, windows)``: for each item the windows ``(first, anchors)``, with the places in
    the item of its two rarest terms. Windows with a term that no document holds are left out.
    """
    known = (
        items.select("item_key", F.posexplode("item").alias("place", "term"))
        .join(terms, "term", "left")
        .groupBy("item_key")
        .agg(F.array_sort(F.collect_list(F.struct("place", "frequency", "term_id"))).alias("at"))
    )
    by_rarity = lambda part: F.array_sort(
        F.transform(part, lambda t: F.struct(t["frequency"].alias("frequency"), t["place"].alias("place"), t["term_id"].alias("term_id")))
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("at") - window, F.lit(0)))
    windows = F.transform(
        starts, lambda first: F.struct(first.alias("first"), F.slice(by_rarity(F.slice("at", first + 1, window)), 1, 2).alias("anchors"))
    )
    # A term that no document holds has no frequency and sorts first.
    held = F.filter(windows, lambda w: F.get(w["anchors"], F.lit(0))["frequency"].isNotNull())
    return known.select("item_key", held.alias("windows")).where(F.size("windows") > 0)


def phrase_matches(index: PostingIndex, items: DataFrame, *, window: int) -> DataFrame:
    """``(id, item_id, item, begin, size, shift, firsts)``: where an item's windows can occur in a
    document.

    ``shift`` is the place in the document of the item's first word (negative when the
    document only holds a later part), ``firsts`` the windows whose rarest terms fit there.
    ``item`` holds the item's words from place ``begin`` on, as far as these windows go.
    """
    windows = kept(anchored_windows(items, index.terms, window), "anchored-windows")
    anchors = windows.select("item_key", F.explode(F.array_distinct(F.flatten("windows.anchors"))).alias("a")).select(
        "item_key", F.col("a.term_id").alias("term_id"), F.col("a.place").alias("item_place")
    )
    aligned = (
        index.postings.join(F.broadcast(anchors) if anchors.count() * 64 <= BROADCAST_BYTES else anchors, "term_id")
        .groupBy("id", "item_key", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.collect_set("item_place").alias("seen"))
    )
    fits = F.filter("windows", lambda w: F.size(F.array_except(w["anchors"]["place"], F.col("seen"))) == 0)
    begin = F.array_min("firsts")
    return (
        aligned.join(windows, "item_key")
        .select("id", "item_key", "shift", F.transform(fits, lambda w: w["first"]).alias("firsts"))
        .where(F.size("firsts") > 0)
        .join(items, "item_key")
        .select(
            "id",
            "item_id",
            F.slice("item", begin + 1, F.array_max("firsts") - begin + window).alias("item"),
            begin.alias("begin"),
            F.size("item").alias("size"),
            "shift",
            "firsts",
        )
    )


def proximity_matches(
    index: PostingIndex, items: DataFrame, *, terms: int = 3, among: int | None = None, within: int | None = None
) -> DataFrame:
    """``(id, item_id, place)``: places from which on ``terms`` different ones of an item's
    ``among`` rarest terms (by default as many) follow in at most ``within`` words (by default
    the item's length), in any order."""
    reach = F.size("item") if within is None else F.lit(within)
    rarest = kept(
        items.select("item_id", F.xxhash64("item").alias("text_key"), reach.alias("reach"), F.explode(F.array_distinct("item")).alias("term"))
        .join(index.terms, "term")
        .groupBy("item_id", "text_key", "reach")
        .agg(F.slice(F.sort_array(F.collect_list(F.struct("frequency", "term_id"))), 1, among or terms).alias("r"))
        .where(F.size("r") >= terms)
        .select("item_id", "text_key", "reach", F.explode("r.term_id").alias("term_id")),
        "rarest-terms",
    )
    # Each stretch of a document overlaps the next by half, so terms that are near enough share
    # one, and however often a term occurs, a stretch holds no more than its length.
    stretch = F.floor(F.col("place") / F.col("reach"))
    near = (
        index.postings.join(F.broadcast(rarest) if rarest.count() * 64 <= BROADCAST_BYTES else rarest, "term_id")
        .withColumn("stretch", F.explode(F.array(stretch - 1, stretch)))
        .groupBy("id", "item_id", "text_key", "reach", "stretch")
        .agg(F.collect_set(F.struct("place", "term_id")).alias("seen"))
        .where(F.size(F.array_distinct("seen.term_id")) >= terms)
    )

    def followed(start: Column) -> Column:
        following = F.filter("seen", lambda s: s["place"].between(start["place"], start["place"] + F.col("reach")))
        return F.size(F.array_distinct(F.transform(following, lambda s: s["term_id"]))) >= terms

    return near.select("id", "item_id", F.explode(F.transform(F.filter("seen", followed), lambda s: s["place"])).alias("place")).distinct()


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    near: bool = False,
    whole_rows: bool = False,
) -> DataFrame:
    """``(id, n_words, n_hit, items)`` per document: its words, how many of them lie inside a
    benchmark window that occurs, and the sorted ids, as text, of the items that it holds.

    With ``near`` there is also ``near_items``: the items of which ``NEAR_TERMS`` of the
    ``NEAR_AMONG`` rarest terms occur as close together as in the item. It finds passages that
    were changed here and there, and now and then a chance meeting of rare words.

    An item shorter than ``window`` is one window. Null and empty texts have no words and
    items without words match nothing. Words of items without an id count as hit, but such items
    have no place in ``items``. Rows that repeat an id each get the
    result for their own text, and so do rows without an id. Other columns are ignored, but
    with ``whole_rows`` the input row comes along as ``row``.
    """
    id_, text = F.col(id_col).cast("long"), F.col(text_col)
    # Candidates are compared with each row's own text, so rows may share a key.
    named = docs.select(
        id_.alias("id"),
        F.coalesce(id_, F.xxhash64(text)).alias("key"),
        F.struct(*(docs.columns if whole_rows else [text_col])).alias("row"),
    )
    text = F.col("row")[text_col]
    items = kept(_items(benchmark, item_id_col, item_text_col, window), "benchmark-items")
    index = build_index(named.select(F.col("key").alias("id"), text.alias("text")), items.select(F.explode("item").alias("term")))
    matches = phrase_matches(index, items, window=window).select(
        "id", F.struct("item_id", "item", "begin", "size", "shift", "firsts").alias("match"), F.lit(None).cast("string").alias("near_item")
    )
    if near:
        close = proximity_matches(index, items, terms=NEAR_TERMS, among=NEAR_AMONG)
        matches = matches.unionByName(
            close.select("id", F.col("item_id").cast("string").alias("near_item")).distinct(), allowMissingColumns=True
        )
    candidates = matches.groupBy("id").agg(
        F.collect_list("match").alias("found"), F.array_sort(F.collect_set("near_item")).alias("near_items")
    )
    # Texts meet their candidates in a shuffle at every size, not in a broadcast at some.
    candidates = kept(candidates.withColumnRenamed("id", "key"), "phrase-candidates")
    words = named.join(candidates.hint("merge"), "key", "left").select(
        "id",
        "row",
        words_of(text).alias("words"),
        F.coalesce("found", F.array()).alias("found"),
        F.coalesce("near_items", F.array().cast("array<string>")).alias("near_items"),
    )

    def occurring(c: Column) -> Column:
        """The windows of a candidate that the document holds word for word."""

        def same(first: Column) -> Column:
            start, length = c["shift"] + first, F.least(c["size"], F.lit(window))
            return (start >= 0) & (
                F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.slice(c["item"], first - c["begin"] + 1, length)
            )

        return F.struct(
            c["item_id"].cast("string").alias("item_id"),
            F.flatten(
                F.transform(
                    F.filter(c["firsts"], same),
                    lambda first: F.sequence(
                        c["shift"] + first, c["shift"] + F.least(first + window, c["size"]) - 1
                    ),
                )
            ).alias("places"),
        )

    matched = words.withColumn("hits", F.filter(F.transform("found", occurring), lambda h: F.size(h["places"]) > 0))
    return matched.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.size(F.array_distinct(F.flatten("hits.places"))).cast("long").alias("n_hit"),
        F.array_sort(F.array_compact(F.array_distinct("hits.item_id"))).alias("items"),
        *(["near_items"] if near else []),
        *(["row"] if whole_rows else []),
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words and benchmark items that leaked into it, and the items
    that it may hold in a changed form."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), near=True)
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "near_items",
    )


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark passage."""
    return contamination(docs, table(spark, folder, "benchmark"), whole_rows=True).where("n_hit = 0").select("row.*")

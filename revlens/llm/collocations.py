"""Phrases whose words belong together, counted in a dictionary of text chunks.

Texts are cut with prefix-free parsing (Boucher et al., "Prefix-free parsing for building big
BWTs", 2019): a chunk ends where the last few words hash to a multiple of ``SPACING``, and the
next chunk begins with these same words. The cuts depend on nearby words only, so repeated
text gives the same chunks wherever it stands. Spark keeps each distinct chunk once, with its
number of occurrences in the parse, and phrases are counted inside the distinct chunks,
weighted with that number. Neighbouring chunks share one word less than the longest phrase
has; a phrase that begins in the shared words is counted in the later chunk alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.common import kept, table

#: One in so many places between words ends a chunk.
SPACING = 16
#: A task works on about this many bytes of text at a time.
PORTION_BYTES = 1 << 23
#: Size of the filter for phrases that longer ones can be made of.
FILTER_BITS = 1 << 26
_SPACE, _STOP = b" ."
#: Maps A-Z to a-z, what parts words to a space and what parts pieces to a full stop.
_PLAIN = bytes(
    _STOP if chr(b) in ".,;:!?\n\v\f\r" else _SPACE if chr(b) == "\t" else b for b in bytes(range(256)).lower()
)
UNKNOWN_LANG = "und"


def portions(batches: Iterator[pa.RecordBatch], size: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer, larger batches of about ``size`` bytes."""
    waiting, held = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            waiting.append(batch.slice(start, 1000))
            held += waiting[-1].nbytes
            if held >= size:
                yield pa.concat_batches(waiting)
                waiting, held = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def word_hashes(words: pa.DictionaryArray) -> np.ndarray:
    """The CRC-32 of each word."""
    distinct = words.dictionary.cast(pa.binary()).to_pylist()
    return np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct))[words.indices.to_numpy()]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of all texts one after another, with the numbers of each word's piece and text."""
    encoded = texts.cast(pa.binary()).to_pylist()
    # A line break parts pieces, so no piece reaches into the next text.
    data = np.frombuffer(b"\n".join(encoded).translate(_PLAIN), np.uint8)
    stop = data == _STOP
    in_word = ~stop & (data != _SPACE)
    edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[in_word])])
    text_ends = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1)
    return words, np.searchsorted(np.flatnonzero(stop), starts), np.searchsorted(text_ends, starts, "right")


def chunks(texts: pa.Array, overlap: int, spacing: int = SPACING) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """``(text, chunk, owned)``: each chunk with its text's number and the number of its words
    that don't begin the next chunk."""
    words, piece, text = split_words(texts)
    n = len(words)
    if not n:
        return text, words, piece
    own = word_hashes(words.dictionary_encode()).astype(np.uint64)
    first = np.append(True, piece[1:] != piece[:-1])
    # A chunk begins at a word inside a piece when it and the next words hash to a multiple.
    begins = first.copy()
    if n > overlap:
        windows = np.zeros(n - overlap, dtype=np.uint64)
        for k in range(overlap):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + own[k : k + len(windows)]
        begins[: n - overlap] |= ((windows >> np.uint64(32)) % np.uint64(spacing) == 0) & (piece[overlap:] == piece[: n - overlap])
    starts = np.flatnonzero(begins)
    following = np.append(starts[1:], n)
    last = np.append(first[starts[1:]], True)  # a piece's last chunk has all its words to itself
    lengths = following - starts + np.where(last, 0, overlap)
    offsets = np.append(0, np.cumsum(lengths))
    members = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets.astype(np.int32), words.take(pa.array(members))), " ")
    return text[starts], joined, following - starts


def chunk_dictionary(docs: DataFrame, max_words: int) -> DataFrame:
    """``(lang, chunk, owned, n)``: each distinct chunk of a language with its occurrences."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in (batch.columns for batch in portions(batches)):
            text, chunk, owned = chunks(texts, max_words - 1)
            yield pa.RecordBatch.from_arrays([lang.take(pa.array(text)), chunk, pa.array(owned)], names=["lang", "chunk", "owned"])

    named = docs.select("lang", F.coalesce("text", F.lit("")).alias("text"))
    parsed = named.mapInArrow(parse, "lang string, chunk string, owned long")
    return parsed.groupBy("lang", "chunk", "owned").agg(F.count(F.lit(1)).alias("n"))


def filter_bit(lang: Column, phrase: Column, words: int) -> Column:
    """The bit of a phrase of so many words: a sum of its words' CRC-32, each times its own odd
    number. ``phrase_counts`` works out the same for all runs in a portion at once."""
    split = F.split(phrase, " ")
    total = F.crc32(lang)
    for k in range(words):
        total = total + F.crc32(F.get(split, F.lit(k))) * (2 * k + 3)
    return total % FILTER_BITS


def phrase_filter(frequent: DataFrame, words: int) -> bytes:
    """A bit for every phrase in ``frequent``, each of so many words. However many there are,
    the filter has one size; where it is crowded, it only lets more phrases through."""
    bits = frequent.select(filter_bit(F.col("lang"), F.col("phrase"), words).alias("bit"))
    words_of = bits.groupBy(F.expr("bit div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 AS int))")).alias("bits"))
    found = words_of.toArrow()  # at most a row for 64 bits
    made = np.zeros(FILTER_BITS // 64, dtype="<i8")
    made[found["word"].to_numpy()] = found["bits"].to_numpy()
    return made.tobytes()


def phrase_counts(dictionary: DataFrame, words: int, shorter: bytes | None = None) -> DataFrame:
    """``(lang, phrase, f)``: how often each run of so many words occurs.

    ``shorter`` is a filter of the runs with one word less that can be part of a frequent one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, chunk, owned, n in (batch.columns for batch in portions(batches)):
            parts = pc.split_pattern(chunk, " ")
            lengths = pc.list_value_length(parts).to_numpy().astype(np.int64)
            word, lang = parts.flatten().dictionary_encode(), langs.dictionary_encode()
            row = np.repeat(np.arange(len(lengths)), lengths)
            place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            begins = place < np.minimum(owned.to_numpy(), lengths - words + 1)[row]
            if shorter:
                own, bits = word_hashes(word), np.frombuffer(shorter, np.uint8)
                bit = word_hashes(lang)[row[: len(row) - words + 2]]
                for k in range(words - 1):
                    bit = bit + own[k : k + len(bit)] * (2 * k + 3)
                bit %= FILTER_BITS
                fits = (bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
                begins[: len(fits) - 1] &= fits[:-1] & fits[1:]
            at = np.flatnonzero(begins)
            if not len(at):
                continue
            # One number stands for the language and the words of a run.
            code, size = word.indices.to_numpy().astype(np.int64), len(lang.dictionary)
            key = lang.indices.to_numpy().astype(np.int64)[row[at]]
            for k in range(words):
                if size * len(word.dictionary) >= 1 << 63:
                    distinct, key = np.unique(key, return_inverse=True)
                    size = len(distinct)
                key = key * len(word.dictionary) + code[at + k]
                size *= len(word.dictionary)
            order = np.argsort(key)
            key, at = key[order], at[order]
            groups = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            sums = np.add.reduceat(n.to_numpy()[row[at]], groups)
            at = at[groups]
            phrase = [word.dictionary.take(pa.array(code[at + k])) for k in range(words)]
            columns = [langs.take(pa.array(row[at])), pc.binary_join_element_wise(*phrase, " "), pa.array(sums)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "f"])

    counted = dictionary.select("lang", "chunk", "owned", "n").mapInArrow(count, "lang string, phrase string, f long")
    return counted.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def frequent_phrases(dictionary: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """``(lang, phrase, words, f)`` of all runs of up to ``max_words`` words that occur at least
    ``min_count`` times.

    No run is more frequent than its parts, so each length is counted only where both runs
    with one word less are frequent.
    """
    found, shorter = None, None
    for words in range(1, max_words + 1):
        counted = phrase_counts(dictionary, words, shorter).where(F.col("f") >= min_count)
        level = kept(counted.select("lang", "phrase", F.lit(words).cast("long").alias("words"), "f"), "frequent-phrases")
        found = found.unionByName(level) if found else level
        if words < max_words:
            shorter = phrase_filter(level, words)
    return found


def collocations(
    docs: DataFrame,
    *,
    lang_col: str = "lang",
    text_col: str = "text",
    max_words: int = 3,
    min_count: int = 10,
    covered_percent: int = 50,
    top: int = 2000,
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases of 2 to
    ``max_words`` words.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two parts do at the cut
    that speaks least for the phrase, and ``n`` the number of words in the language. The
    score is a million times ``a * a / (l * r)``, rounded down. A phrase that occurs in at least
    ``covered_percent`` of its places inside one longer phrase gives way to it.

    A-Z count as a-z; punctuation and line breaks part phrases. Texts without a language are
    one of their own, ``und``. Null and empty texts hold no words, repeated rows count each time,
    and other columns are ignored.
    """
    named = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN_LANG)).alias("lang"), F.col(text_col).alias("text"))
    dictionary = kept(chunk_dictionary(named, max_words), "chunk-dictionary")
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("n") * F.col("owned")).alias("n"))
    frequent = frequent_phrases(dictionary, max_words, min_count)

    words = F.split("phrase", " ")
    phrases = frequent.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - 1)).alias("k")).select(
        "*",
        F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("words").cast("int")), " ").alias("right"),
    )
    part = lambda side, name: frequent.select("lang", F.col("phrase").alias(side), F.col("f").alias(name))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    scored = (
        cuts.join(part("left", "l"), ["lang", "left"])
        .join(part("right", "r"), ["lang", "right"])
        .withColumn("over", (exact("a") * exact("a")).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)"))
        .withColumn("under", (exact("l") * exact("r")).cast("decimal(38,0)"))
        .withColumn("score", F.expr("over div under"))
        .groupBy("lang", "phrase", "words", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("least"))
    )
    # What a longer phrase covers: all its shorter runs of at least two words.
    runs = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words").cast("int") - 1),
            lambda size: F.transform(
                F.sequence(F.lit(1), F.col("words").cast("int") - size + 1), lambda at: F.array_join(F.slice(words, at, size), " ")
            ),
        )
    )
    covering = (
        phrases.where("words > 2")
        .select("lang", F.explode(runs).alias("phrase"), F.col("a").alias("longer"))
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(covering, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
        .select("lang", "phrase", "a", "least.*")
        .withColumn("rank", F.row_number().over(best).cast("long"))
        .where(F.col("rank") <= top)
        .join(F.broadcast(totals), "lang")  # a row per language
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return collocations(table(spark, folder, "documents"))

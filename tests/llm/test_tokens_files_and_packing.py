"""Token ids, their files and packed sequences against the tokenizer itself."""

import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm import packing, token_files
from revlens.llm.tokens import END_ID, ID_TYPE, encoder, tokenizer_file

TEXTS = ["", None, "Hello, world!", "a  b\n\n c\t d ", "it's we'll 'tis ''s", "<|endoftext|> x", "x  <|endoftext|> y", "日本語 é Über x\x1cy", "end. Next(one)",
         "word " * 4000, "x" * 5000, "cóte.  z", "1234,567.89 ab12"]


def _ids(text):
    return Tokenizer.from_file(tokenizer_file()).encode(text or "", add_special_tokens=False).ids


def test_word_lookup_gives_the_tokenizers_ids():
    texts = [t or "" for t in TEXTS]
    got = [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoder(tokenizer_file()).encode(texts)]
    assert got == [_ids(t) for t in texts]


def test_ranks_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 7, 8, 9, 5000):
        ranks = rng.choice([0, 3, 255, 256, 65535], n).astype(np.uint16)
        assert (token_files.decode_ranks(*token_files.encode_ranks(ranks), n) == ranks).all()


def _docs(spark):
    rows = [(7 * i % 50, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (0, "", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)


def test_files_round_trip(spark, tmp_path):
    docs = _docs(spark)
    token_files.write_token_files(docs, str(tmp_path), tokenizer_file())
    got = token_files.read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [r["id"] for r in got] == sorted([r["doc_id"] for r in docs.collect()], key=lambda i: -1 if i is None else i)
    start = 0
    for r in got:
        assert r["start"] == start and len(r["ids"]) == 4 * r["n_tokens"]
        start += r["n_tokens"]
    want = sorted((str(r["doc_id"]), [*_ids(r["text"]), END_ID]) for r in docs.collect())
    assert sorted((str(r["id"]), np.frombuffer(r["ids"], "<u4").tolist()) for r in got) == want
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), tokenizer_file())
    assert token_files.read_token_files(spark, str(tmp_path / "none")).collect() == []


def test_plan_fills_sequences():
    rng = random.Random(2)
    counts = {n: rng.randrange(1, 40) for n in range(1, 101)}
    runs = packing.plan(counts, 100)
    taken = {n: 0 for n in counts}
    for r in runs:
        taken[r.length] += r.repeats * r.each
    room = []  # piece by piece, longest first, into the first sequence with room
    for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        place = next((i for i, left in enumerate(room) if left >= length), len(room))
        room[place : place + 1] = [(room[place] if place < len(room) else 100) - length]
    assert taken == counts and max(r.sequence + r.repeats for r in runs) <= len(room)


def test_packed_documents(spark):
    docs = _docs(spark)
    found = packing.pack_documents(docs, tokenizer_file(), size=64).collect()
    filled = {}
    for r in found:
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for slots in filled.values():
        ends = [0, *(o + n for o, n in sorted(slots))]
        assert [o for o, _ in sorted(slots)] == ends[:-1] and ends[-1] <= 64
    want = []
    for r in docs.collect():
        ids = np.array([*_ids(r["text"]), END_ID], dtype="<u4")
        first = len(ids) % 64 or min(64, len(ids))
        for piece, start in enumerate([0, *range(first, len(ids), 64)]):
            part = ids[start : first if not start else start + 64]
            want.append((str(r["doc_id"]), piece, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted((str(r[0]), *r[1:5]) for r in found) == sorted(want)
    assert packing.pack_documents(docs.limit(0), tokenizer_file()).collect() == []


def test_ranks_of_a_length_that_all_pieces_share(spark):
    pieces = spark.range(500).select(F.col("id").alias("row"), F.lit(5).cast("long").alias("length"))
    for part_pieces in (7, 1000):
        assert sorted(r["rank"] for r in packing.ranked(pieces, part_pieces).collect()) == list(range(500))

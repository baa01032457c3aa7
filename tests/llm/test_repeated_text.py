"""Repeated passages against counting every passage of every text."""

import random
from collections import Counter

import numpy as np
import pytest

from revlens.llm import repeated_text as rt
from revlens.llm.common import kept


def test_suffix_array_and_common_prefixes():
    rng = random.Random(1)
    for _ in range(500):
        symbols = rng.choice([1, 2, 3, 5])
        text = bytes(rng.randrange(symbols) for _ in range(rng.randrange(1, 60)))
        found = rt.suffix_array(np.frombuffer(text, np.uint8))
        assert found.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        before, shared = rt.common_prefixes(np.frombuffer(text, np.uint8), found)
        for i, j in zip(found[1:].tolist(), found[:-1].tolist()):
            n = 0
            while max(i, j) + n < len(text) and text[i + n] == text[j + n]:
                n += 1
            assert (before[i], shared[i]) == (j, n)


def test_equal_passages_get_equal_keys():
    rng = random.Random(2)
    common = bytes(rng.randrange(97, 100) for _ in range(40))
    key_of = {}
    for _ in range(50):
        text = bytes(rng.randrange(97, 123) for _ in range(rng.randrange(30))) + common + b"xyz" * rng.randrange(9)
        stretches = rt.stretches(text, 12, 3)
        assert [s[0] for s in stretches[1:]] == [s[0] + s[1] for s in stretches[:-1]]
        for start, n, key, _ in stretches:
            for at in range(start, start + n):
                assert key_of.setdefault(text[at : at + 12], key) == key


def _slow(texts, length):
    passages = [[t[i : i + length] for i in range(len(t) - length + 1)] for t in texts]
    seen = Counter(p for found in passages for p in found)
    for text, found in zip(texts, passages):
        gone = {i + k for i, p in enumerate(found) if seen[p] > 1 for k in range(length)}
        starts = sorted(i for i in gone if i - 1 not in gone)
        ends = sorted(i + 1 for i in gone if i + 1 not in gone)
        yield len(text), list(zip(starts, ends)), bytes(b for i, b in enumerate(text) if i not in gone)


@pytest.mark.parametrize("crowded", [100, 1])
def test_removes_what_occurs_elsewhere(spark, crowded):
    rng = random.Random(3)
    common = "".join(rng.choice("abcd é") for _ in range(150))
    texts = [None, "", "short", common, common, "a" * 50, "a" * 30, "b" * 900, "abc" * 40]
    for _ in range(60):
        own, at = "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(60))), rng.randrange(100)
        texts.append(own + common[at : at + rng.randrange(50)])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    found = sorted(rt.without_repeats(docs, length=8, crowded=crowded).collect(), key=lambda r: r["id"])
    got = [(r["n_bytes"], [tuple(s) for s in r["removed"]], bytes(r["kept"])) for r in found]
    assert got == list(_slow([(t or "").encode() for t in texts], 8))


def test_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "one two three"), (1, "one two four"), (None, "one two three")], "doc_id long, text string")
    got = sorted((r["id"] or 0, bytes(r["kept"])) for r in rt.without_repeats(docs, length=8).collect())
    assert got == [(0, b""), (1, b""), (1, b"four")]
    assert rt.without_repeats(docs.limit(0), length=8).collect() == []


def test_only_texts_with_repeats_are_shuffled(spark):
    texts = [f"{i} " * 40 for i in range(1000, 2000)]
    keys = spark.createDataFrame([(t,) for t in texts[:300]], "text string")
    marked = rt.may_match(spark.createDataFrame([(t,) for t in texts], "text string"), keys, "text")
    likely = {r["text"] for r in marked.where("may_match").collect()}
    assert likely >= set(texts[:300]) and len(likely) < 400
    assert marked.count() == 1000
    assert not rt.may_match(keys, keys.limit(0), "text").where("may_match").count()


def test_stretches_whose_key_occurs_once_are_not_shuffled(spark, monkeypatch):
    rows = {}

    def counted(frame, name):
        made = kept(frame, name)
        rows.setdefault(name, made.count())
        return made

    monkeypatch.setattr(rt, "kept", counted)
    rng = random.Random(4)
    texts = ["".join(rng.choice("abcdefghijklmnop") for _ in range(2000)) for _ in range(40)]
    texts += [texts[0][500:700] + "q" * 9, texts[1][:300]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["id"]: [tuple(s) for s in r["removed"]] for r in rt.without_repeats(docs, length=40).collect() if r["removed"]}
    assert found == {0: [(500, 700)], 1: [(0, 300)], 40: [(0, 200)], 41: [(0, 300)]}
    assert rows["distinct-stretches"] < rows["stretches"] / 5

"""Phrases against counting every run of words."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from revlens.llm import collocations as co

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _runs(text, most):
    for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
        words = re.findall(r"[^\x20\x09]+", piece)
        for k in range(1, most + 1):
            for i in range(len(words) - k + 1):
                yield tuple(words[i : i + k])


def _slow(rows, most, least, covered, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        counts["und" if lang is None else lang].update(_runs(text, most))
    found = []
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in common.items():
            inside = [b for q, b in common.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if inside and 100 * max(inside) >= covered * a:
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], start=1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


def test_matches_a_plain_count(spark):
    rng = random.Random(4)
    phrase = lambda: rng.choice(["New York City", "in the", "Été à", "a", "b", "the\tend", "x.y", "c\x1fd", "a b"])
    text = lambda: "".join(phrase() + rng.choice([" ", " ", "  ", ", ", "\n"]) for _ in range(rng.randrange(60)))
    rows = [(rng.choice(["en", "fr", None, "und"]), text()) for _ in range(80)]
    rows += [("en", None), ("en", ""), ("fr", " .,"), ("en", "go " * 3000), ("en", rows[0][1]), ("en", rows[0][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    for most, top in ((3, 2000), (4, 7)):
        got = co.collocations(docs, max_words=most, min_count=5, top=top).collect()
        assert sorted(tuple(r) for r in got) == _slow(rows, most, 5, 50, top)
    assert co.collocations(docs.limit(0)).collect() == []


def test_chunks_count_each_word_once():
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(1000)}" for _ in range(n)) for n in (5000, 0, 1, 3000)]
    rows = list(zip(*(column.tolist() if hasattr(column, "tolist") else column.to_pylist() for column in co.chunks(pa.array(texts), 2))))
    for number, text in enumerate(texts):
        own = [(chunk.split(), owned) for of, chunk, owned in rows if of == number]
        assert [w for words, owned in own for w in words[:owned]] == text.split()
        for (a, owned), (b, _) in zip(own, own[1:]):
            assert a[owned:] == b[:2]
    assert len(rows) > 100


def test_portions_keep_all_rows():
    batches = [pa.record_batch({"x": list(range(start, start + 2500))}) for start in (0, 2500)]
    found = list(co.portions(iter(batches), size=9000))
    assert len(found) == 3 and [x for batch in found for x in batch["x"].to_pylist()] == list(range(5000))

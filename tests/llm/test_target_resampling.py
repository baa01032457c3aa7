"""Resampling weights against hashing every run of words by itself."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from revlens.llm import target_resampling as tr

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _features(text, most):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) for r in runs]


@pytest.mark.parametrize("text", ["", "a", "Hello, wörld ABC-9  x", "x" * 300 + " y " + "z" * 70_000 + " q r"])
def test_checksums_of_runs(text):
    checksums, ends = tr.running_checksums(text)
    got = [c for n in (1, 2, 3) for c in tr.run_checksums(checksums, ends, n).tolist()]
    assert got == _features(text, 3)[1]


def _slow(docs, target, most, buckets, min_words, percent):
    hashed = [(i, *_features(t, most)) for i, t in docs]
    s, t = (Counter(f % buckets for found in all_ for f in found) for all_ in ([h[2] for h in hashed], [_features(x, most)[1] for x in target]))
    S, T = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets)))) for b in range(buckets)]
    rows = []
    for i, words, found in hashed:
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[f % buckets] for f in found)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([i, len(found), weight, weight + noise, None, words >= min_words])
    drawn = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, row in enumerate(drawn[: percent * len(drawn) // 100], start=1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


def test_matches_a_plain_draw(spark):
    rng = random.Random(6)
    text = lambda words: " ".join(rng.choice(words) for _ in range(rng.randrange(40)))
    docs = [(i, text(["Gold", "ring", "é", "of", "the", "x1"])) for i in range(100)]
    docs += [(200, None), (201, ""), (None, docs[0][1]), (5, docs[5][1]), (202, "gold " * 20_000)]
    target = [text(["gold", "ring", "king"]) for _ in range(20)] + [None]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, place int")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for most in (1, 2):
        got = tr.resampled(frame, goal, max_words=most, buckets=50, min_words=10, percent=30).collect()
        assert sorted((tuple(r) for r in got), key=str) == _slow(docs, target, most, 50, 10, 30)
    assert tr.resampled(frame.limit(0), goal).collect() == []

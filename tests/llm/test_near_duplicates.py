"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from revlens.llm import near_duplicates as nd


def _slow_fingerprint(text, k=3):
    words = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).split()
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "a b c", "a b c a b c a b c", "Été à la mer " * 9000])
def test_fingerprint(text):
    assert nd.fingerprint(text, 3) & (1 << 64) - 1 == _slow_fingerprint(text)


def _labels(prints, ids):
    label = {f: f for f in prints}

    def find(f):
        while label[f] != f:
            f = label[f]
        return f

    for a in label:
        for b in label:
            if (a ^ b).bit_count() <= 2:
                label[find(a)] = find(b)
    groups = {}
    for f, i in zip(prints, ids):
        groups.setdefault(find(f), []).append(i)
    return {i: min(g) for g in groups.values() for i in g}


@pytest.mark.parametrize("dense_bucket", [2, 64])
def test_links_connect_what_all_pairs_connect(spark, dense_bucket):
    rng = random.Random(dense_bucket)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for _ in range(150):  # chains and clusters of near copies
        prints.add(rng.choice(sorted(prints)) ^ 1 << rng.randrange(64) ^ (1 << rng.randrange(64)) * rng.randrange(2))
    prints = sorted(prints)
    frame = spark.createDataFrame([(int(np.uint64(f).astype(np.int64)), i) for i, f in enumerate(prints)], "fp long, node long")
    edges = nd.links(frame, 2, dense_bucket=dense_bucket).collect()
    found = list(range(len(prints)))

    def find(i):
        while found[i] != i:
            i = found[i]
        return i

    for a, b in edges:
        assert (prints[a] ^ prints[b]).bit_count() <= 2
        found[find(a)] = find(b)
    want = _labels(prints, range(len(prints)))
    pairs = {(find(a), want[a]) for a in want}
    assert len(pairs) == len(set(want.values())) == len({root for root, _ in pairs})


def test_thresholds_add_up_and_take_the_cheapest():
    cost, chosen = nd.allocate_thresholds([[0, 5, 9, 20], [0, 50, 60, 70], [0, 1, 2, 3]], 0)
    assert sum(chosen) == 0 and chosen == [-1, -1, 2] and cost == 3


def test_groups_of_odd_rows(spark):
    text = "one two three four five six seven eight nine ten eleven twelve"
    found = [(3, text, 1), (1, text.upper(), 2), (2, "another text altogether", 3), (2, "another text altogether", 3),
             (5, None, 4), (4, "", 5), (None, text, 6)]
    docs = spark.createDataFrame(found, "doc_id long, text string, fp long")
    got = sorted(nd.near_duplicate_groups(docs).select("id", "component_id").collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 1), (2, 2), (2, 2), (3, 1), (4, 4), (5, 4), (None, 1)]
    kept = nd.one_per_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 4]
    assert nd.near_duplicate_groups(docs.limit(0)).collect() == []

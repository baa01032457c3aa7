"""Quality weights, toxicity scores and text likelihoods on small made-up corpora."""

import itertools
import math
import random
import zlib

import numpy as np
import pytest

from revlens.llm import likelihood, quality, toxicity

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "s", "ra", "del", "")]


def _corpus(spark, bad_word, n=600):
    """Half of the rows hold ``bad_word``; the label says which."""
    rng = random.Random(3)
    rows = []
    for i in range(n):
        words = rng.choices(WORDS, k=rng.randrange(8, 60))
        if i % 2:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), bad_word)
        rows.append((i, " ".join(words), i % 2, "x"))
    rows += [(n, None, None, None), (n + 1, "", 0, "x"), (n + 1, "", 0, "x"), (None, " ".join(rng.choices(WORDS, k=3000)), None, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, label int, score string")


def test_toxicity_on_held_out_rows(spark):
    docs = _corpus(spark, "Zorg!")
    scored = toxicity.toxicity(docs, docs.select("doc_id", "label"), label_col="label").collect()
    assert len(scored) == 604 and all(0 <= r["score"] <= 1 for r in scored)
    held = [r for r in scored if r["held_out"] and r["id"] < 600]
    assert held and all(zlib.crc32(str(r["id"]).encode()) % 5 == 0 for r in held)
    assert np.mean([(r["score"] >= 0.5) == r["id"] % 2 for r in held]) > 0.95
    assert toxicity.toxicity(docs.limit(0), docs.select("doc_id", "label").limit(0), label_col="label").collect() == []


def test_quality_keeps_good_documents(spark):
    docs = _corpus(spark, "###")
    labels = docs.selectExpr("doc_id", "1 - label AS quality").where("doc_id % 3 = 0")
    found = quality.resample(docs, labels).collect()
    assert len(found) == 604
    keep = {r["doc_id"]: r["quality_keep"] for r in found}
    assert np.mean([keep[i] for i in range(0, 600, 2)]) > 0.98
    assert np.mean([keep[i] for i in range(1, 600, 2)]) < 0.1
    assert sum(r["quality_keep"] for r in quality.resample(docs, labels, size=50).collect()) == 50
    assert quality.resample(docs.limit(0), labels).collect() == []


@pytest.mark.parametrize("bins", [2, 7, 4096])
def test_kth_largest(spark, bins):
    rng = random.Random(bins)
    values = [rng.choice([0.5, -1e9, 1e9, rng.gauss(0, 1)]) for _ in range(300)]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 77, 300):
        assert quality.kth_largest(frame, "v", k, bins=bins) == sorted(values, reverse=True)[k - 1]


def test_lattice_sums_over_all_segmentations():
    scores = {"▁": -1.0, "▁a": -2.0, "a": -1.5, "b": -2.5, "ab": -3.0, "▁ab": -4.0, "aba": -2.2} | {f"<0x{b:02X}>": -9.0 for b in range(256)}
    text = "▁abab"
    total = 0.0
    for cuts in itertools.product([0, 1], repeat=len(text) - 1):
        pieces, start = [], 0
        for at in [i + 1 for i, c in enumerate(cuts) if c] + [len(text)]:
            pieces.append(text[start:at])
            start = at
        if all(p in scores for p in pieces):
            total += math.exp(sum(scores[p] for p in pieces))
    assert math.isclose(likelihood.log_probability("abab", scores, 3), math.log(total))
    assert math.isclose(likelihood.log_probability("é", scores, 3), -1.0 - 18.0)
    assert math.isfinite(likelihood.log_probability("ab" * 20_000, scores, 3))


def test_text_scores(spark):
    docs = _corpus(spark, "Zorg")
    found = likelihood.text_scores(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), likelihood.vocabulary_file())
    got = {r["id"]: r for r in found.collect()}
    texts = {r["doc_id"]: [*(r["text"] or "").lower().split(), "\n"] for r in docs.collect() if r["doc_id"] is not None}
    counts = {}
    for i, words in texts.items():
        for w in words if zlib.crc32(str(i).encode()) % 10 else []:
            counts[w] = counts.get(w, 0) + 1
    n = sum(counts.values())
    assert got.keys() == texts.keys()
    for i, words in texts.items():
        base = sum(math.log10((counts.get(w, 0) + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in words)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(words), sum(w in counts for w in words))
        assert got[i]["train_tokens"] == n and math.isclose(got[i]["base_score"], base) and got[i]["score"] < 0
    assert likelihood.text_scores(docs.limit(0), likelihood.vocabulary_file()).collect() == []


def test_each_row_has_its_own_score(spark):
    rows = [(1, "ka lo"), (1, "ka lo"), (1, "mi"), (None, "tu"), (None, "re ka lo")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = likelihood.text_scores(docs, likelihood.vocabulary_file()).collect()
    assert sorted((r["id"] or 0, r["n_tokens"]) for r in found) == [(0, 2), (0, 4), (1, 2), (1, 3), (1, 3)]

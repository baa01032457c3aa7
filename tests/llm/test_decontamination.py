"""Benchmark passages against looking for every window in every document."""

import random
import re

from revlens.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return WORD.findall((text or "").translate(LOWER))


def _slow(docs, items, window):
    found = []
    for id_, text in docs:
        words, hit, held = _words(text), set(), set()
        for item_id, item in items:
            parts = _words(item)
            for i in range(max(1, len(parts) - window + 1)) if parts else ():
                part = parts[i : i + window]
                for j in range(len(words) - len(part) + 1):
                    if words[j : j + len(part)] == part:
                        hit |= set(range(j, j + len(part)))
                        held |= {str(item_id)} if item_id is not None else set()
        found.append((id_, len(words), len(hit), sorted(held)))
    return sorted(found, key=str)


def _run(spark, docs, items, window):
    d = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, words string")
    b = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, term int")
    found = dc.contamination(d, b, window=window).collect()
    return sorted(((r["id"], r["n_words"], r["n_hit"], r["items"]) for r in found), key=str)


def test_matches_a_plain_search(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "b", "c", "D", "é", "7"]) for _ in range(n))
    items = [(i, text(rng.randrange(1, 9))) for i in range(12)] + [(10, "b b"), (20, None), (21, "!?"), (None, "é é D a"), (2, "c c c c c")]
    docs = [(i, text(rng.randrange(0, 60))) for i in range(40)]
    docs += [(100, None), (101, ""), (102, items[3][1]), (102, items[3][1]), (103, "x " * 3000 + items[0][1])]
    for window in (3, 5):
        assert _run(spark, docs, items, window) == _slow(docs, items, window)


def test_empty_tables(spark):
    assert _run(spark, [], [(1, "a b")], 3) == []
    assert _run(spark, [(1, "a b")], [], 3) == [(1, 2, 0, [])]


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "gold x x ring x king"), (2, "gold ring " + "x " * 40 + "king")], "id long, text string")
    items = spark.createDataFrame([(5, ["king", "gold", "ring"])], "item_id long, item array<string>")
    index = dc.build_index(docs, items.selectExpr("explode(item) AS term"))
    assert {r["id"] for r in dc.proximity_matches(index, items, terms=3, within=10).collect()} == {1}


def test_changed_passages_are_near_items(spark):
    item = [f"w{i}" for i in range(40)]
    changed = ["new" if i % 8 == 3 else word for i, word in enumerate(item)]
    apart = " ".join(word + " x" * 50 for word in item)
    docs = spark.createDataFrame([(1, "x " + " ".join(changed)), (2, apart), (3, " ".join(item))], "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")
    got = {r["id"]: (r["n_hit"], r["items"], r["near_items"]) for r in dc.contamination(docs, items, near=True).collect()}
    assert got == {1: (0, [], ["5"]), 2: (0, [], []), 3: (40, ["5"], ["5"])}


def test_a_very_long_item(spark):
    words = [f"w{i % 997}x{i}" for i in range(20_000)]
    docs = spark.createDataFrame([(1, " ".join(words[500:540])), (2, " ".join(words)), (3, "w1 w2")], "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(words))], "item_id long, text string")
    got = {r["id"]: (r["n_hit"], r["items"]) for r in dc.contamination(docs, items).collect()}
    assert got == {1: (40, ["5"]), 2: (20_000, ["5"]), 3: (0, [])}

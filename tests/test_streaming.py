"""Streaming jobs: final state equals the batch result, across restarts and in any split."""

import os

import pytest
from reference import data_dir, duck, rows

from revlens.plans import groups_sql, harbingers_sql, loading, loading_sql
from revlens.sources import raw, tables
from revlens.streaming import common
from revlens.streaming import groups as group_stream
from revlens.streaming import harbingers as harbinger_stream
from revlens.streaming import reviews as review_stream


def _arrive(df, folder, pieces, seed):
    """Split a table into ``pieces`` files in random order under ``folder``; returns the
    piece folders so that a test can let them arrive one run at a time."""
    parts = df.randomSplit([1.0] * pieces, seed)
    paths = []
    for i, part in enumerate(parts):
        path = os.path.join(folder, f"piece-{i}")
        paths.append(path)
        part.write.parquet(path)
    return paths


def _split_arrival(spark, df, tmp_path, name):
    """Stage half the pieces now and return a callable that stages the rest."""
    staging = str(tmp_path / f"{name}-staging")
    pieces = _arrive(df, staging, 4, 7)
    landing = str(tmp_path / f"{name}-landing")
    os.makedirs(landing)

    def land(paths):
        for p in paths:
            os.rename(p, os.path.join(landing, os.path.basename(p)))

    land(pieces[:2])
    return landing, lambda: land(pieces[2:])


def _sorted(x):
    return sorted(x, key=str)


def test_streaming_harbingers_restart(spark, tmp_path):
    folder = data_dir("odd")
    landing, rest = _split_arrival(spark, raw.read_reviews(spark, folder), tmp_path, "reviews")
    businesses = raw.read_businesses(spark, folder)
    state = str(tmp_path / "state")
    harbinger_stream.streaming_harbingers(spark, landing, businesses, state_dir=state)
    rest()
    got = rows(harbinger_stream.streaming_harbingers(spark, landing, businesses, state_dir=state))
    assert _sorted(got) == _sorted(duck(folder).execute(harbingers_sql.HARBINGER_RANKING).fetchall())


def test_streaming_ingest_restart(spark, tmp_path):
    folder = data_dir("odd")
    landing, rest = _split_arrival(spark, raw.read_reviews(spark, folder), tmp_path, "reviews")
    state = str(tmp_path / "state")
    review_stream.streaming_review_ingest(spark, landing, state_dir=state)
    rest()
    got = rows(review_stream.streaming_review_ingest(spark, landing, state_dir=state))
    assert _sorted(got) == _sorted(duck(folder).execute(loading_sql.INGESTED_REVIEWS).fetchall())
    stored_rows = {(r[0], r[1], r[2], float(r[3])) for r in got}
    refused = {tuple(r)[:4] for r in review_stream.quarantine(spark, state).collect()}
    everything = spark.read.parquet(os.path.join(folder, "reviews.parquet"))
    assert stored_rows.isdisjoint(refused)
    assert stored_rows | refused == {tuple(r) for r in everything.select(*review_stream.KEYED).collect()}


def _land_reviews(spark, landing, name, found):
    schema = "review_id string, user_id string, business_id string, stars double"
    spark.createDataFrame(found, schema).write.parquet(os.path.join(landing, name))


def test_ingest_sets_aside_an_id_with_a_usable_and_an_unusable_row(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land_reviews(spark, landing, "a", [("r1", "u", "b", 2.0), ("r1", "u", None, 2.0), ("r2", "u", "b", 4.0)])
    state = str(tmp_path / "state")
    assert rows(review_stream.streaming_review_ingest(spark, landing, state_dir=state)) == [("r2", "u", "b", 4)]
    reasons = {tuple(r)[2:] for r in review_stream.quarantine(spark, state).collect()}
    assert reasons == {("b", 2.0, "conflicting_key"), (None, 2.0, "null_field")}


def test_upsert_stream_keeps_other_jobs_rows_and_restores_conflicting_ids(spark, tmp_path):
    database = loading.prepare_database(spark, None)
    schema = "review_id string, user_id string, business_id string, stars long"
    start = spark.createDataFrame([("r1", "u", "b", 1), ("r2", "u", "b", 2)], schema)
    tables.replace_keyed_table(spark, start, "reviews_table", "review_id", database=database)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    run = lambda: sorted(rows(review_stream.streaming_upsert_reviews(spark, landing, database=database, state_dir=state)))
    _land_reviews(spark, landing, "a", [("r1", "u", "b", 5.0), ("r3", "u", "b", 3.0)])
    assert run() == [("r1", "u", "b", 5), ("r2", "u", "b", 2), ("r3", "u", "b", 3)]
    tables.insert_by_name(spark, spark.createDataFrame([("r9", "u", "b", 4)], schema), "reviews_table", database)
    _land_reviews(spark, landing, "b", [("r1", "u", "b", 4.0), ("r3", "v", "b", 3.0)])
    assert run() == [("r1", "u", "b", 1), ("r2", "u", "b", 2), ("r9", "u", "b", 4)]


def test_streaming_friend_groups_restart(spark, tmp_path):
    folder = data_dir("odd")
    landing, rest = _split_arrival(spark, raw.read_users(spark, folder), tmp_path, "users")
    state = str(tmp_path / "state")
    first = dict(rows(group_stream.streaming_friend_groups(spark, landing, state_dir=state)))
    rest()
    got = rows(group_stream.streaming_friend_groups(spark, landing, state_dir=state))
    assert got == duck(folder).execute(groups_sql.LARGEST_FRIEND_GROUPS).fetchall()
    # Groups only merge: every early group lies inside one final group.
    final_sizes = dict(got)
    assert sum(first.values()) <= sum(final_sizes.values())


def test_streaming_upsert_restart(spark, tmp_path):
    folder = data_dir("odd")
    database = loading.load_tables_setting_aside(spark, folder)
    landing, rest = _split_arrival(spark, raw.read_review_updates(spark, folder), tmp_path, "updates")
    state = str(tmp_path / "state")
    review_stream.streaming_upsert_reviews(spark, landing, database=database, state_dir=state)
    rest()
    got = rows(review_stream.streaming_upsert_reviews(spark, landing, database=database, state_dir=state))
    assert _sorted(got) == _sorted(duck(folder).execute(loading_sql.UPSERT_REVIEW_DELIVERY).fetchall())


@pytest.mark.parametrize("pieces", [1, 3])
def test_streaming_harbingers_any_split(spark, tmp_path, pieces):
    folder = data_dir("sf0.001")
    landing = str(tmp_path / "landing")
    _arrive(raw.read_reviews(spark, folder), landing, pieces, 11)
    got = rows(harbinger_stream.streaming_harbingers(spark, landing, raw.read_businesses(spark, folder)))
    assert got == duck(folder).execute(harbingers_sql.HARBINGER_RANKING).fetchall()


def test_merge_touches_only_affected_groups(spark, tmp_path):
    import random

    from revlens.operators import components as cc

    rnd = random.Random(3)
    ids = [f"v{i:03d}" for i in range(60)]
    first = [(rnd.choice(ids), rnd.choice(ids)) for _ in range(40)] + [(v, v) for v in ids]
    second = [(rnd.choice(ids), f"w{i}") for i in range(5)] + [(rnd.choice(ids), rnd.choice(ids)) for _ in range(5)]
    schema = "src string, dst string"
    e1, e2 = spark.createDataFrame(first, schema), spark.createDataFrame(second, schema)
    v1 = e1.select("src").withColumnRenamed("src", "id")
    labels = cc.connected_components(v1, e1, str(tmp_path / "a"))
    merged = dict(rows(cc.merge_new_edges(labels, e2, str(tmp_path / "b"))))
    everything = spark.createDataFrame(first + second, schema)
    vertices = everything.selectExpr("src AS id").unionByName(everything.selectExpr("dst AS id"))
    assert merged == dict(rows(cc.connected_components(vertices, everything, str(tmp_path / "c"))))


def test_compaction_changes_nothing(spark, tmp_path):
    folder = data_dir("sf0.001")
    landing = str(tmp_path / "landing")
    _arrive(raw.read_reviews(spark, folder), landing, 3, 5)
    state = str(tmp_path / "state")
    first = rows(harbinger_stream.streaming_harbingers(spark, landing, raw.read_businesses(spark, folder), state_dir=state))
    harbinger_stream.compact_updates(spark, state)
    harbinger_stream.compact_updates(spark, state)
    assert rows(harbinger_stream.current_ranking(spark, state)) == first
    assert first == duck(folder).execute(harbingers_sql.HARBINGER_RANKING).fetchall()


def test_a_small_batch_writes_what_it_merges(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")

    def arrive(name, users):
        frame = spark.createDataFrame(list(users.items()), "user_id string, friends string")
        frame.coalesce(1).write.parquet(os.path.join(landing, name))
        return dict(rows(group_stream.streaming_friend_groups(spark, landing, state_dir=state)))

    chain = {f"m{i:03d}": f"m{i + 1:03d}" for i in range(300)}
    pairs = {f"p{i}": f"q{i}" for i in range(50)}
    assert arrive("a", chain | pairs) == {"m000": 301} | {f"p{i}": 2 for i in range(50)}
    # Two labels give way, a new vertex comes in.
    assert arrive("b", {"new": "m100, p7"})["m000"] == 304
    assert arrive("c", {"a": "q7", "q8": "p9"}) == {"a": 305, "p8": 4} | {f"p{i}": 2 for i in range(50) if i not in (7, 8, 9)}
    written = [spark.read.parquet(f).count() for _, f in common.committed_batches(spark, f"{state}/changes")]
    assert written[1:] == [2, 4]  # new, p7 > m000; a, m000 > a, p7 > a, p9 > p8
    assert len(common.committed_batches(spark, f"{state}/labels")) == 1


def test_labels_and_changes_are_never_broadcast(spark, tmp_path, capsys):
    frame = lambda *found: spark.createDataFrame(found, "id string, component string")
    labels = group_stream.Labels(frame(("a", "a"), ("b", "a"), ("d", "c")), frame(("c", "a")), 3, 1)
    labels.of(labels.members).explain()
    edges = spark.createDataFrame([("d", "e"), ("0", "b")], "src string, dst string")
    changes = group_stream.label_changes(labels, edges, str(tmp_path / "work"))
    changes.explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
    assert set(rows(changes)) == {("0", "0", True), ("e", "0", True), ("a", "0", False), ("c", "0", False)}

"""The batch entry point, its command line, and closure prediction."""

import math
import random
from datetime import date

import pandas as pd
import pytest
from reference import data_dir, duck, rows, same_multiset

from revlens.plans import batch, groups_sql, harbingers_sql, loading, loading_sql, prediction
from revlens.sources import raw, tables


def test_parse_args():
    args = batch.parse_args(["groups", "harbingers", "-i", "in", "-o", "out", "-c", "ck", "-s", "tables"])
    assert args.jobs == ["groups", "harbingers"] and args.input == "in" and args.output == "out"
    assert args.checkpoint == "ck" and args.source == "tables"
    assert batch.parse_args(["-i", "in", "-o", "out"]).jobs == []
    with pytest.raises(SystemExit):
        batch.parse_args(["cliques", "-i", "in", "-o", "out"])


def test_no_job_means_no_work(spark, tmp_path):
    out = tmp_path / "out"
    assert rows(batch.run_jobs(spark, data_dir("sf0.001"), jobs=[], output_path=str(out))) == []
    assert not out.exists()


def test_batch_writes_both_folders(spark, tmp_path):
    folder = data_dir("odd")
    out = str(tmp_path / "out")
    got = rows(batch.run_jobs(spark, folder, output_path=out, checkpoint_dir=str(tmp_path / "ck"), preview=False))
    con = duck(folder)
    want = [("groups", c, n) for c, n in con.execute(groups_sql.LARGEST_FRIEND_GROUPS).fetchall()]
    want += [("harbingers", u, n) for u, n in con.execute(harbingers_sql.HARBINGER_RANKING).fetchall()]
    assert sorted(got, key=str) == sorted(want, key=str)
    groups_csv = spark.read.schema("component string, count long").csv(f"{out}/cliques.csv")
    harbingers_csv = spark.read.schema("user_id string, count long").csv(f"{out}/harbingers.csv")
    assert groups_csv.count() == len([w for w in want if w[0] == "groups"])
    assert harbingers_csv.count() == len([w for w in want if w[0] == "harbingers"])


def test_refused_load_stops_ranking_from_tables(spark, tmp_path):
    # The sf0.001 tables carry repeated keys, so the checked load refuses them and there
    # are no earlier stored tables to rank from.
    with pytest.raises(RuntimeError, match="load was refused"):
        batch.run_jobs(spark, data_dir("sf0.001"), jobs=["load", "harbingers"], source="tables",
                       output_path=str(tmp_path / "o"), preview=False)


def _features_by_pandas(folder):
    b = pd.read_parquet(f"{folder}/businesses.parquet")
    r = pd.read_parquet(f"{folder}/reviews.parquet")
    b = b[b.business_id.notna()]
    closed_listings = b[b.is_open == 0].groupby("business_id").size()
    bad = r[(r.stars < 3) & r.user_id.notna() & r.business_id.notna()][["business_id", "user_id"]].drop_duplicates()
    bad = bad.assign(cl=bad.business_id.map(closed_listings).fillna(0))
    per_user = bad.groupby("user_id").cl.sum()
    bad = bad.assign(elsewhere=bad.user_id.map(per_user) - bad.cl)
    share = bad.groupby("business_id").elsewhere.apply(lambda s: float((s > 0).mean()))
    depth = bad.groupby("business_id").elsewhere.mean()
    return share, depth


def test_prediction_features_and_scores(spark):
    folder = data_dir("sf0.01")
    features = prediction.business_features(
        raw.read_businesses(spark, folder), raw.read_reviews(spark, folder), raw.read_users(spark, folder)
    )
    got = {r["business_id"]: r for r in features.collect()}
    share, depth = _features_by_pandas(folder)
    for business, value in share.items():
        if business in got:
            assert math.isclose(got[business]["harbinger_share"], value, abs_tol=1e-9)
            assert math.isclose(got[business]["harbinger_depth"], depth[business], abs_tol=1e-9)
    assert features.where("harsh_share < 0 OR harsh_share > 1 OR reviewer_fans < 0").count() == 0
    scored = prediction.score_closures(features).cache()
    listed = spark.read.parquet(f"{folder}/businesses.parquet").where("business_id IS NOT NULL")
    assert scored.count() == listed.select("business_id").distinct().count()
    assert scored.where("closure_probability < 0 OR closure_probability > 1").count() == 0


def test_prediction_foresees_the_logged_closings(spark):
    folder = data_dir("sf0.1")
    scored = prediction.closure_prediction(spark, folder).cache()
    still_open = duck(folder).execute(
        "SELECT count(*) FROM (SELECT business_id FROM businesses GROUP BY 1 "
        "HAVING count(*) FILTER (WHERE is_open = 0) = 0)"
    ).fetchone()[0]
    assert scored.count() == still_open
    assert prediction.holdout_auc(scored) > 0.85
    held = scored.where("split = 'holdout' AND closed IS NOT NULL")
    assert held.where("predicted_closed = (closed = 1)").count() > 0.8 * held.count()


def test_only_open_businesses_and_later_closings_count(spark):
    features = spark.createDataFrame(
        [(b, closed, *[0.0] * len(prediction.FEATURES)) for b, closed in
         [("shuts", 0.0), ("stays", 0.0), ("reopened", 0.0), ("gone", 1.0), ("unknown", None)]],
        "business_id string, closed double, " + ", ".join(f"{f} double" for f in prediction.FEATURES),
    )
    log = spark.createDataFrame(
        [("shuts", "2019-01-02"), ("shuts", "2019-03-01"), ("reopened", "2018-12-31"), ("gone", "2019-05-05"),
         ("unknown", "2019-05-05"), ("stays", None), ("stays", ""), ("elsewhere", "2019-01-01")],
        "business_id string, closed_on string",
    )
    found = prediction.closings_to_come(features, log, date(2018, 12, 31)).select("business_id", "closed")
    assert dict(rows(found)) == {"shuts": 1.0, "stays": 0.0, "reopened": 0.0, "unknown": None}


def test_prediction_finds_a_planted_signal(spark):
    # Made up for the test: businesses that close get mostly bad reviews.
    rng = random.Random(4)
    businesses = [(f"b{i}", int(i % 3 > 0)) for i in range(600)]
    reviews = [
        (f"u{rng.randrange(300)}", b, float(rng.choice([1, 2, 2, 4] if not is_open else [3, 4, 5, 2])))
        for b, is_open in businesses
        for _ in range(8)
    ]
    features = prediction.business_features(
        spark.createDataFrame(businesses, "business_id string, is_open long"),
        spark.createDataFrame(reviews, "user_id string, business_id string, stars double"),
    )
    assert prediction.holdout_auc(prediction.score_closures(features.checkpoint())) > 0.85


def test_groups_from_json_equal_those_from_parquet(spark, tmp_path):
    folder = data_dir("sf0.001")
    raw.read_users(spark, folder).write.json(f"{tmp_path}/users.json")
    from_json = batch.run_jobs(spark, str(tmp_path), jobs=["groups"], fmt="json", preview=False)
    assert rows(from_json) == rows(batch.run_jobs(spark, folder, jobs=["groups"], preview=False))


def test_command_line_end_to_end(tmp_path):
    import os
    import subprocess
    import sys

    out = tmp_path / "out"
    env = dict(os.environ)
    env["PYTHONPATH"] = os.pathsep.join([os.path.dirname(os.path.dirname(os.path.abspath(__file__)))]
                                        + [p for p in [env.get("PYTHONPATH")] if p])
    done = subprocess.run(
        [sys.executable, "-m", "revlens", "groups", "harbingers", "-i", data_dir("sf0.001"), "-o", str(out),
         "-c", str(tmp_path / "state")],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    parts = lambda d: [p for p in os.listdir(out / d) if p.startswith("part-")]
    assert parts("cliques.csv") and parts("harbingers.csv")
    lines = "".join(open(out / "harbingers.csv" / p).read() for p in sorted(parts("harbingers.csv")))
    first = duck(data_dir("sf0.001")).execute(harbingers_sql.HARBINGER_RANKING).fetchall()[0]
    assert lines.splitlines()[0] == f"{first[0]},{first[1]}"


def test_merge_keeps_what_earlier_runs_stored(spark, tmp_path):
    folder = data_dir("odd")
    database = loading.prepare_database(spark, None)

    def run(name, job, **options):
        return batch.run_jobs(
            spark, folder, jobs=[job], output_path=str(tmp_path / name), database=database, preview=False, **options
        )

    run("load", "load", set_aside=True)
    run("merge", "merge")
    wanted = duck(folder).execute(loading_sql.UPSERT_REVIEW_DELIVERY).fetchall()
    assert same_multiset(rows(tables.read_table(spark, "reviews_table", database)), wanted)
    run("again", "merge")
    assert same_multiset(rows(tables.read_table(spark, "reviews_table", database)), wanted)
    refused = spark.read.parquet(str(tmp_path / "merge/quarantine/review_delivery"))
    assert refused.count() and not refused.where("reason IS NULL").count()

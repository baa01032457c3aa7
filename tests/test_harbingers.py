"""The harbinger ranking: hand-built cases, file sources, plan shape and reference SQL."""

import json
import os

import pytest
from reference import data_dir, duck, rows

from revlens.operators import harbingers as ops
from revlens.plans import harbingers, harbingers_sql
from revlens.sources import raw

BUSINESSES = "business_id string, is_open long, name string"
REVIEWS = "review_id string, user_id string, business_id string, stars double"


def _rank(spark, businesses, reviews):
    b = spark.createDataFrame([(bid, open_, f"n-{bid}") for bid, open_ in businesses], BUSINESSES)
    r = spark.createDataFrame(
        [(f"r{i}", u, bid, None if s is None else float(s)) for i, (u, bid, s) in enumerate(reviews)], REVIEWS
    )
    return rows(ops.harbinger_ranking(b, r))


CASES = [
    # (businesses [id, is_open], reviews [user, business, stars], expected ranking)
    ([("b1", 0), ("b2", 0)], [("u1", "b1", 2), ("u1", "b2", 2), ("u2", "b2", 2)], [("u1", 2), ("u2", 1)]),
    ([("b", 0)], [("u", "b", 3), ("v", "b", 2.5)], [("v", 1)]),
    ([("b", 0)], [("u", "b", 1), ("u", "b", 2), ("u", "b", 5)], [("u", 1)]),
    ([("b", 1), ("c", None)], [("u", "b", 1), ("u", "c", 1), ("u", "z", 1)], []),
    ([("b", 0)], [("u", "b", None), (None, "b", 1)], [(None, 1)]),
    ([("b", 0), ("b", 0)], [("u", "b", 1)], [("u", 2)]),
    ([("b", 0)], [("v", "b", 1), ("u", "b", 1)], [("u", 1), ("v", 1)]),
    # A business listed both open and closed counts only through its closed row.
    ([("b", 1), ("b", 0)], [("u", "b", 1)], [("u", 1)]),
    # Ids compare exactly: case and padding matter, a null business never matches.
    ([("B", 0), ("b ", 0)], [("u", "b", 1), ("u", None, 1)], []),
    # Null user first among equal counts; then binary order (upper case before lower).
    ([("b", 0)], [("a", "b", 1), (None, "b", 2), ("Z", "b", 1)], [(None, 1), ("Z", 1), ("a", 1)]),
]


@pytest.mark.parametrize("businesses,reviews,expected", CASES)
def test_ranking_cases(spark, businesses, reviews, expected):
    assert _rank(spark, businesses, reviews) == expected


def test_closed_business_reviewers_law(spark):
    """Rows per user of the pairing equal the user's count in the ranking."""
    b = spark.createDataFrame([("b", 0, "x"), ("b", 0, "y"), ("c", 0, None), ("d", 1, "z")], BUSINESSES)
    r = spark.createDataFrame(
        [("1", "u", "b", 1.0), ("2", "u", "c", 2.0), ("3", "v", "d", 1.0), ("4", "u", "b", 2.0)], REVIEWS
    )
    pairs = ops.closed_business_reviewers(b, r)
    assert sorted(rows(pairs)) == [("b", "x", "u"), ("b", "y", "u"), ("c", None, "u")]
    assert rows(ops.harbinger_ranking(b, r)) == [("u", 3)]


def test_bad_reviewer_counts_keep_zero_rows(spark):
    b = spark.createDataFrame([("b", 0, "x"), ("b", 0, "x"), ("c", 0, None), ("d", 1, None)], BUSINESSES)
    r = spark.createDataFrame(
        [("1", "u", "b", 1.0), ("2", None, "b", 1.0), ("3", "v", "b", 2.0), ("4", "u", "b", 2.0)], REVIEWS
    )
    assert sorted(rows(ops.bad_reviewers_per_closed_business(b, r))) == [("b", 2), ("c", 0)]


def _write_json(folder, name, records):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"{name}.json"), "w") as f:
        for rec in records:
            f.write((rec if isinstance(rec, str) else json.dumps(rec)) + "\n")


def test_json_source_with_nested_fields_and_bad_line(spark, tmp_path):
    # Made-up deliveries; the last review line is deliberately broken JSON.
    folder = str(tmp_path / "json-input")
    _write_json(folder, "businesses", [
        {"business_id": "b1", "name": "One", "is_open": 0, "categories": ["Food"],
         "attributes": {"RestaurantsTakeOut": True, "BusinessParking": {"lot": True}}},
        {"business_id": "b2", "name": None, "is_open": 0, "attributes": None},
    ])
    _write_json(folder, "reviews", [
        {"review_id": "r", "user_id": "u1", "business_id": "b1", "stars": 2, "text": "tab\there ", "date": ""},
        {"review_id": "r", "user_id": "u1", "business_id": "b2", "stars": 2.0},
        {"review_id": "r", "user_id": "u2", "business_id": "b2", "stars": 2},
        "{not json",
    ])
    scanned = raw.scan_reviews(spark, folder, fmt="json").collect()
    assert len(scanned) == 4
    assert scanned[0]["text"] == "tab\there " and scanned[0]["date"] == ""
    assert all(v is None for v in scanned[3])
    biz = raw.scan_businesses(spark, folder, fmt="json").collect()
    assert [(r["business_id"], r["parking_lot"], r["categories"]) for r in biz] == [
        ("b1", True, ["Food"]), ("b2", None, None)
    ]
    ranking = harbingers.harbinger_ranking(spark, folder, fmt="json")
    assert rows(ranking) == [("u1", 2), ("u2", 1)]


def test_job_writes_csv_and_fails_if_it_exists(spark, tmp_path):
    out = str(tmp_path / "out")
    got = rows(harbingers.harbingers_of_closure(spark, data_dir("sf0.001"), output_path=out, preview=False))
    back = spark.read.schema("user_id string, count long").csv(f"{out}/harbingers.csv")
    assert sorted(rows(back), key=str) == sorted(got, key=str)
    with pytest.raises(Exception):
        harbingers.harbingers_of_closure(spark, data_dir("sf0.001"), output_path=out, preview=False)


def test_scan_pushes_filters_and_prunes_columns(spark):
    plan = harbingers.harbinger_ranking(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(stars), LessThan(stars,3.0)" in plan or "LessThan(stars,3" in plan
    assert "EqualTo(is_open,0)" in plan
    assert "ReadSchema: struct<user_id:string,business_id:string,stars:double>" in plan
    assert "ReadSchema: struct<business_id:string,is_open:bigint>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql,ordered",
    [
        (harbingers.harbinger_ranking, harbingers_sql.HARBINGER_RANKING, True),
        (harbingers.top_harbingers, harbingers_sql.TOP_HARBINGERS, True),
        (harbingers.top_harbinger, harbingers_sql.TOP_HARBINGER, True),
        (harbingers.bad_reviews, harbingers_sql.BAD_REVIEW_PAIRS, False),
        (harbingers.closed_businesses, harbingers_sql.CLOSED_BUSINESS_LISTINGS, False),
        (harbingers.closed_business_reviewers, harbingers_sql.CLOSED_BUSINESS_REVIEWERS, False),
        (harbingers.closure_bad_reviewer_counts, harbingers_sql.CLOSED_BUSINESS_BAD_REVIEWER_COUNTS, False),
        (harbingers.closures_per_user, harbingers_sql.HARBINGER_RANKING, False),
        (harbingers.closures_by_city, harbingers_sql.CLOSURES_BY_CITY, False),
    ],
)
def test_matches_reference_sql(spark, data, job, sql, ordered):
    folder = data_dir(data)
    got = rows(job(spark, folder))
    want = duck(folder).execute(sql).fetchall()
    if not ordered:
        got, want = sorted(got, key=str), sorted(want, key=str)
    assert got == want


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_approximate_counts_within_five_percent(spark, data):
    folder = data_dir(data)
    exact = duck(folder).execute(harbingers_sql.CLOSED_BUSINESS_BAD_REVIEWER_COUNTS).fetchall()
    est = dict(rows(harbingers.approx_bad_reviewers_per_business(spark, folder)))
    assert set(est) == {b for b, _ in exact}
    for business, n in exact:
        assert abs(est[business] - n) <= 0.05 * n
    users = duck(folder).execute(
        f"SELECT count(user_id) FROM ({harbingers_sql.HARBINGER_RANKING}) r"
    ).fetchall()[0][0]
    (guess,) = rows(harbingers.approx_harbinger_users(spark, folder))[0]
    assert abs(guess - users) <= 0.05 * users


def test_closures_by_city_normalises_names(spark, tmp_path):
    folder = str(tmp_path / "cities")
    spark.createDataFrame(
        [("b1", 0, " Ardenvale"), ("b1", 0, "ardenvale"), ("b2", 1, "ARDENVALE "), ("b3", 0, None), ("b4", 1, "Oak")],
        "business_id string, is_open long, city string",
    ).write.parquet(f"{folder}/businesses.parquet")
    spark.createDataFrame(
        [("r1", "u1", "b1", 1.0), ("r2", "u2", "b1", 2.0), ("r3", "u1", "b1", 1.0), ("r4", "u3", "b3", 2.5),
         ("r5", None, "b3", 1.0), ("r6", "u4", "b4", 1.0)],
        "review_id string, user_id string, business_id string, stars double",
    ).write.parquet(f"{folder}/reviews.parquet")
    got = sorted(rows(harbingers.closures_by_city(spark, folder)), key=str)
    assert got == sorted([("ardenvale", 2, 1, 2, 0.5), (None, 1, 1, 1, 1.0), ("oak", 1, 0, 0, 0.0)], key=str)


def _ranking_by_rules(businesses, reviews):
    closed = [b for b, is_open in businesses if is_open == 0 and b is not None]
    pairs = {(b, u) for u, b, s in reviews if s is not None and s < 3}
    counts = {}
    for b, u in pairs:
        if b is None:
            continue
        matches = closed.count(b)
        if matches:
            counts[u] = counts.get(u, 0) + matches
    return sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is not None, kv[0] or ""))


def test_ranking_matches_rules_on_generated_rows(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    ids = st.sampled_from(["b", "B", "b ", "c", None])
    users = st.sampled_from(["u", "U", "v", None])
    stars = st.sampled_from([1.0, 2.0, 2.5, 3.0, 5.0, None])
    samples = []

    @settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.tuples(ids, st.sampled_from([0, 1, None])), max_size=5),
           st.lists(st.tuples(users, ids, stars), max_size=8))
    def collect(businesses, reviews):
        samples.append((businesses, reviews))

    collect()
    for businesses, reviews in samples[:12]:
        assert _rank(spark, businesses, reviews) == _ranking_by_rules(businesses, reviews)


def test_estimates_of_small_businesses_are_close(spark, tmp_path):
    businesses = spark.range(3000).selectExpr("concat('b', id) AS business_id", "cast(id AS string) AS name", "0L AS is_open")
    businesses.write.parquet(str(tmp_path / "businesses.parquet"))
    spark.range(3000).selectExpr("concat('b', id) AS business_id", "explode(sequence(0L, id % 19)) AS n").selectExpr(
        "business_id", "concat(business_id, 'u', n) AS user_id", "1.0D AS stars"
    ).write.parquet(str(tmp_path / "reviews.parquet"))
    for business, guess in rows(harbingers.approx_bad_reviewers_per_business(spark, str(tmp_path))):
        exact = int(business[1:]) % 19 + 1
        assert abs(guess - exact) <= 0.05 * exact

"""Keyed stored tables: checked loads, appends, upserts, quarantine and quality reports."""

import os
import subprocess
import sys
import uuid

import pytest
from reference import data_dir, duck, rows

from revlens.operators import quality
from revlens.plans import closure_warnings, closure_warnings_sql, harbingers, loading, loading_sql
from revlens.sources import raw, tables

REVIEW_COLUMNS = ("review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date")


def _delivery(tmp_path, spark, businesses, reviews, updates=None):
    """Write a small raw delivery folder of Parquet tables and return its path."""
    folder = str(tmp_path / f"in-{uuid.uuid4().hex[:6]}")
    spark.createDataFrame(businesses, "business_id string, name string, is_open long").write.parquet(
        f"{folder}/businesses.parquet"
    )
    spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], 0, 0, 0, "text", "2010-01-01") for r in reviews],
        "review_id string, user_id string, business_id string, stars double, useful long, funny long, "
        "cool long, text string, date string",
    ).write.parquet(f"{folder}/reviews.parquet")
    if updates is not None:
        # The later delivery carries its columns in another order.
        spark.createDataFrame(
            [(r[3], r[2], r[0], r[1]) for r in updates],
            "stars double, business_id string, review_id string, user_id string",
        ).write.parquet(f"{folder}/review_updates.parquet")
    return folder


def _db(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:8]}"
    return tables.create_database(spark, name, str(tmp_path / name))


CLEAN_BUSINESSES = [("b1", "One", 0), ("b2", None, 1)]
CLEAN_REVIEWS = [("r1", "u1", "b1", 2.0), ("r2", "u2", "b1", 5.0), ("r3", "u1", "b2", 1.0)]


def test_clean_load_replaces_both_tables_bucketed(spark, tmp_path):
    db = _db(spark, tmp_path)
    report = loading.load_tables(spark, _delivery(tmp_path, spark, CLEAN_BUSINESSES, CLEAN_REVIEWS), database=db)
    assert rows(report) == []
    stored = tables.read_table(spark, "reviews_table", db)
    assert stored.schema.simpleString() == "struct<review_id:string,user_id:string,business_id:string,stars:bigint>"
    assert sorted(rows(stored)) == [("r1", "u1", "b1", 2), ("r2", "u2", "b1", 5), ("r3", "u1", "b2", 1)]
    assert sorted(rows(tables.read_table(spark, "businesses_table", db))) == [("b1", 0, "One"), ("b2", 1, None)]
    info = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED `{db}`.`reviews_table`").collect()}
    assert info["Num Buckets"] == "3" and "review_id" in info["Bucket Columns"]
    from_tables = harbingers.harbinger_ranking(spark, None, source="tables", database=db)
    assert rows(from_tables) == [("u1", 1)]
    # Reloading the same files gives the same tables.
    loading.load_tables(spark, _delivery(tmp_path, spark, CLEAN_BUSINESSES, CLEAN_REVIEWS), database=db)
    assert sorted(rows(tables.read_table(spark, "reviews_table", db))) == sorted(rows(stored))


@pytest.mark.parametrize(
    "businesses,reviews,expected",
    [
        (CLEAN_BUSINESSES, CLEAN_REVIEWS + [("r1", "u9", "b2", 3.0)], [("reviews", "repeated_key", "review_id", 1)]),
        (CLEAN_BUSINESSES + [("b1", "Again", 0)], CLEAN_REVIEWS, [("businesses", "repeated_key", "business_id", 1)]),
        (CLEAN_BUSINESSES, CLEAN_REVIEWS + [("r9", None, "b1", 2.0)], [("reviews", "null", "user_id", 1)]),
        (CLEAN_BUSINESSES, CLEAN_REVIEWS + [("r9", "u", "b1", 2.5)], [("reviews", "fractional", "stars", 1)]),
        (CLEAN_BUSINESSES + [("b9", "x", None)], CLEAN_REVIEWS, [("businesses", "null", "is_open", 1)]),
    ],
)
def test_refused_load_leaves_old_tables(spark, tmp_path, businesses, reviews, expected):
    db = _db(spark, tmp_path)
    loading.load_tables(spark, _delivery(tmp_path, spark, CLEAN_BUSINESSES, CLEAN_REVIEWS), database=db)
    before = sorted(rows(tables.read_table(spark, "reviews_table", db)))
    report = loading.load_tables(spark, _delivery(tmp_path, spark, businesses, reviews), database=db)
    assert rows(report) == expected
    assert sorted(rows(tables.read_table(spark, "reviews_table", db))) == before
    assert sorted(rows(tables.read_table(spark, "businesses_table", db))) == [("b1", 0, "One"), ("b2", 1, None)]


def test_deliveries_add_up_and_a_refused_one_changes_nothing(spark, tmp_path):
    db = _db(spark, tmp_path)
    first = _delivery(tmp_path, spark, CLEAN_BUSINESSES, CLEAN_REVIEWS, updates=[("r4", "u4", "b2", 2.0)])
    second = _delivery(tmp_path, spark, [], [], updates=[("r5", "u5", "b2", 4.0)])
    clashing = _delivery(tmp_path, spark, [], [], updates=[("r5", "u5", "b2", 1.0), ("r6", "u6", "b2", 1.0)])
    loading.load_tables(spark, first, database=db)
    assert rows(loading.append_review_delivery(spark, first, database=db)) == []
    assert rows(loading.append_review_delivery(spark, second, database=db)) == []
    assert rows(loading.append_review_delivery(spark, clashing, database=db)) == [("stored_key", "review_id", 1)]
    ids = lambda: sorted(r[0] for r in rows(tables.read_table(spark, "reviews_table", db)))
    assert ids() == ["r1", "r2", "r3", "r4", "r5"]
    loading.upsert_review_delivery(spark, clashing, database=db)
    assert ids() == ["r1", "r2", "r3", "r4", "r5", "r6"]


def test_another_process_ranks_from_the_stored_tables(spark, tmp_path):
    folder = _delivery(tmp_path, spark, CLEAN_BUSINESSES, CLEAN_REVIEWS)

    def run(*args):
        done = subprocess.run(
            [sys.executable, "-m", "revlens", *args, "-i", folder, "-o", str(tmp_path / args[0])],
            env=os.environ
            | {
                "PYTHONPATH": os.pathsep.join([os.path.dirname(os.path.dirname(os.path.abspath(__file__))), *sys.path]),
                "PYSPARK_SUBMIT_ARGS": f"--conf spark.sql.warehouse.dir={tmp_path}/warehouse --conf spark.ui.enabled=false "
                f"--conf spark.checkpoint.dir={tmp_path}/shared pyspark-shell",
            },
            cwd=tmp_path, capture_output=True, text=True, timeout=300,
        )
        assert done.returncode == 0, done.stderr[-2000:]

    run("load")
    run("harbingers", "--source", "tables")
    assert rows(spark.read.csv(str(tmp_path / "harbingers/harbingers.csv"))) == [("u1", "1")]


KEYED = "review_id string, user_id string, business_id string, stars double"


def _merge(spark, db, name, *found):
    return sorted(rows(loading.upsert_reviews(spark, spark.createDataFrame(found, KEYED), database=db, name=name)))


def test_deliveries_of_two_processes_survive(spark, tmp_path):
    name = f"shared_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE `{name}`")  # in the warehouse, which both processes use
    folder = _delivery(tmp_path, spark, CLEAN_BUSINESSES, CLEAN_REVIEWS, updates=[("r5", "u5", "b1", 3.0)])
    loading.load_tables(spark, folder, database=name)
    _merge(spark, name, "mine", ("r4", "u4", "b1", 1.0))
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    done = subprocess.run(
        [sys.executable, "-m", "revlens", "merge", "--database", name, "-i", folder, "-o", str(tmp_path / "out"), "--delivery", "theirs"],
        env=os.environ
        | {
            "PYTHONPATH": os.pathsep.join([os.path.dirname(os.path.dirname(os.path.abspath(__file__))), *sys.path]),
            "PYSPARK_SUBMIT_ARGS": f"--conf spark.sql.warehouse.dir={warehouse} --conf spark.ui.enabled=false "
            f"--conf spark.checkpoint.dir={tmp_path}/shared pyspark-shell",
        },
        cwd=tmp_path, capture_output=True, text=True, timeout=300,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    ids = lambda frame: sorted(r["review_id"] for r in frame.collect())
    assert ids(tables.read_table(spark, "reviews_table", name)) == ["r1", "r2", "r3", "r4", "r5"]
    assert [r[0] for r in _merge(spark, name, "again", ("r6", "u6", "b1", 2.0))] == ["r1", "r2", "r3", "r4", "r5", "r6"]
    assert ids(loading.withdraw_delivery(spark, "theirs", database=name)) == ["r1", "r2", "r3", "r4", "r6"]


def test_a_merge_overtaken_by_another_starts_again(spark, tmp_path, monkeypatch):
    db = _db(spark, tmp_path)
    loading.load_tables(spark, _delivery(tmp_path, spark, CLEAN_BUSINESSES, CLEAN_REVIEWS), database=db)
    plain, overtaken = tables._with_rows, []

    def slow(*args):
        made = plain(*args)
        if not overtaken:
            overtaken.append(True)
            _merge(spark, db, "faster", ("r1", "u1", "b1", 3.0), ("r7", "u7", "b1", 1.0))
        return made

    monkeypatch.setattr(tables, "_with_rows", slow)
    got = _merge(spark, db, "slower", ("r1", "u1", "b1", 4.0), ("r8", "u8", "b1", 1.0))
    assert got == [("r1", "u1", "b1", 4), ("r2", "u2", "b1", 5), ("r3", "u1", "b2", 1), ("r7", "u7", "b1", 1), ("r8", "u8", "b1", 1)]
    got = sorted(rows(loading.withdraw_delivery(spark, "slower", database=db)))
    assert got == [("r1", "u1", "b1", 3), ("r2", "u2", "b1", 5), ("r3", "u1", "b2", 1), ("r7", "u7", "b1", 1)]


def test_a_merge_writes_only_the_buckets_it_changes(spark, tmp_path):
    db = _db(spark, tmp_path)
    many = spark.createDataFrame([(f"r{i}", "u", "b", i % 5) for i in range(200)], KEYED.replace("double", "long"))
    tables.replace_keyed_table(spark, many, "reviews_table", "review_id", database=db, buckets=8)
    folders = lambda: tables._versions(spark, db)[1]["reviews_table"].folders
    before = folders()
    assert len(_merge(spark, db, "one", ("r3", "v", "b", 1.0))) == 200
    assert sum(a != b for a, b in zip(before, folders())) == 1
    after = folders()
    _merge(spark, db, "one again", ("r3", "v", "b", 1.0))
    assert folders() == after
    scan = tables.read_table(spark, "reviews_table", db).where("review_id = 'r3'")
    assert rows(scan) == [("r3", "v", "b", 1)]


def test_withdrawing_leaves_what_the_others_stored(spark, tmp_path):
    db = _db(spark, tmp_path)
    loading.load_tables(spark, _delivery(tmp_path, spark, CLEAN_BUSINESSES, CLEAN_REVIEWS), database=db)
    _merge(spark, db, "first", ("r1", "a", "b1", 1.0), ("r4", "a", "b1", 1.0))
    _merge(spark, db, "second", ("r1", "b", "b1", 2.0), ("r2", "b", "b1", 2.0), ("r4", "b", "b1", 2.0), ("r5", "b", "b1", 2.0))
    _merge(spark, db, "third", ("r2", "b", "b1", 2.0), ("r4", "c", "b1", 3.0))
    left = lambda name: [r[:2] for r in sorted(rows(loading.withdraw_delivery(spark, name, database=db)))]
    expected = [("r1", "a"), ("r2", "b"), ("r3", "u1"), ("r4", "c")]
    assert left("second") == expected and left("second") == expected
    assert left("third") == [("r1", "a"), ("r2", "u2"), ("r3", "u1"), ("r4", "a")]
    assert left("first") == [("r1", "u1"), ("r2", "u2"), ("r3", "u1")]
    with pytest.raises(ValueError, match="no change"):
        left("fourth")


def test_append_matches_columns_by_name(spark, tmp_path):
    folder = _delivery(tmp_path, spark, CLEAN_BUSINESSES, CLEAN_REVIEWS, updates=[("r4", "u4", "b2", 2.0)])
    db = _db(spark, tmp_path)
    loading.load_tables(spark, folder, database=db)
    assert rows(loading.append_review_delivery(spark, folder, database=db)) == []
    assert ("r4", "u4", "b2", 2) in rows(tables.read_table(spark, "reviews_table", db))


def test_append_refused_on_stored_key(spark, tmp_path):
    folder = _delivery(
        tmp_path, spark, CLEAN_BUSINESSES, CLEAN_REVIEWS, updates=[("r1", "u1", "b1", 4.0), ("r5", None, "b1", 1.5)]
    )
    db = _db(spark, tmp_path)
    loading.load_tables(spark, folder, database=db)
    report = sorted(rows(loading.append_review_delivery(spark, folder, database=db)))
    assert report == [("fractional", "stars", 1), ("null", "user_id", 1), ("stored_key", "review_id", 1)]
    assert len(rows(tables.read_table(spark, "reviews_table", db))) == 3


def test_upsert_is_idempotent(spark, tmp_path):
    updates = [
        ("r1", "u1", "b1", 4.0),  # replaces the stored row
        ("r9", "u9", "b2", 1.0), ("r9", "u9", "b2", 1.0),  # new, sent twice: counts once
        ("r2", "u2", "b1", 1.0), ("r2", "u2", "b1", 3.0),  # conflicting: stored row stays
        ("r3", "u1", "b2", 2.5),  # fractional: stored row stays
    ]
    folder = _delivery(tmp_path, spark, CLEAN_BUSINESSES, CLEAN_REVIEWS, updates=updates)
    db = _db(spark, tmp_path)
    quarantine = str(tmp_path / "q1")
    loading.load_tables(spark, folder, database=db)
    first = sorted(rows(loading.upsert_review_delivery(spark, folder, database=db, quarantine_path=quarantine)))
    assert first == [("r1", "u1", "b1", 4), ("r2", "u2", "b1", 5), ("r3", "u1", "b2", 1), ("r9", "u9", "b2", 1)]
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{quarantine}/review_delivery").collect())
    assert reasons == ["conflicting_key", "conflicting_key", "fractional_stars"]
    delivery = spark.read.parquet(f"{folder}/review_updates.parquet")
    again = loading.upsert_reviews(spark, delivery, database=db, quarantine_path=str(tmp_path / "q2"))
    assert sorted(rows(again)) == first


def test_quarantine_reasons_in_order(spark):
    reviews = spark.createDataFrame(
        [("a", "u", "b", 2.0), ("a", "u", "b", 2.0), ("c", None, "b", 2.5), ("d", "u", "b", 2.5),
         ("d", "u", "b", 3.0), (None, None, None, None), ("e", "u", "b", 1.0)],
        "review_id string, user_id string, business_id string, stars double",
    )
    got = sorted(rows(quality.quarantine_reasons(reviews)), key=str)
    assert got == sorted([
        ("a", "u", "b", 2.0, "repeated_key"), ("a", "u", "b", 2.0, "repeated_key"),
        ("c", None, "b", 2.5, "null_field"), ("d", "u", "b", 2.5, "fractional_stars"),
        ("d", "u", "b", 3.0, None), (None, None, None, None, "null_field"), ("e", "u", "b", 1.0, None),
    ], key=str)


def test_keyed_rows_split(spark):
    reviews = spark.createDataFrame(
        [("a", "u", "b", 2.0), ("a", "u", "b", 2.0), ("c", "u", "b", 2.0), ("c", "v", "b", 2.0),
         ("d", "u", "b", 2.5), ("e", "u", None, 1.0), ("f", "u", "b", 4.0)],
        "review_id string, user_id string, business_id string, stars double",
    )
    kept, refused = quality.keyed_review_rows(reviews)
    assert sorted(rows(kept)) == [("a", "u", "b", 2), ("f", "u", "b", 4)]
    assert sorted((r[0], r[4]) for r in rows(refused)) == [
        ("c", "conflicting_key"), ("c", "conflicting_key"), ("d", "fractional_stars"), ("e", "null_field")
    ]


def test_quarantine_job_writes_two_outputs(spark, tmp_path):
    out = str(tmp_path / "quarantine")
    got = rows(loading.quarantine_reviews(spark, data_dir("odd"), output_path=out))
    accepted = spark.read.parquet(f"{out}/outcome=accepted")
    assert accepted.where("reason IS NOT NULL").count() == 0
    assert accepted.count() == accepted.select("review_id").distinct().count()
    assert spark.read.parquet(f"{out}/outcome=refused").where("reason IS NULL").count() == 0
    assert len(got) == spark.read.parquet(os.path.join(data_dir("odd"), "reviews.parquet")).count()


def _on_loaded_tables(job):
    return lambda spark, folder: job(spark, folder, database=loading.load_tables_setting_aside(spark, folder))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql,ordered",
    [
        (loading.review_key_violations, loading_sql.REVIEW_KEY_VIOLATIONS, False),
        (loading.business_key_violations, loading_sql.BUSINESS_KEY_VIOLATIONS, False),
        (loading.review_null_violations, loading_sql.REVIEW_NULL_VIOLATIONS, False),
        (loading.business_null_violations, loading_sql.BUSINESS_NULL_VIOLATIONS, False),
        (loading.fractional_star_reviews, loading_sql.FRACTIONAL_STAR_REVIEWS, False),
        (loading.reviews_without_business, loading_sql.REVIEWS_WITHOUT_BUSINESS, False),
        (loading.reviews_without_user, loading_sql.REVIEWS_WITHOUT_USER, False),
        (loading.relisted_businesses, loading_sql.RELISTED_BUSINESSES, False),
        (loading.quarantine_reviews, loading_sql.QUARANTINE_REVIEWS, False),
        (loading.load_tables, loading_sql.LOAD_TABLES, False),
        (loading.harbingers_from_tables, loading_sql.HARBINGERS_FROM_TABLES, True),
        (_on_loaded_tables(loading.append_review_delivery), loading_sql.APPEND_REVIEW_DELIVERY, False),
        (_on_loaded_tables(loading.upsert_review_delivery), loading_sql.UPSERT_REVIEW_DELIVERY, False),
        (loading.stored_reviews, loading_sql.STORED_REVIEWS, False),
        (loading.stored_businesses, loading_sql.STORED_BUSINESSES, False),
        (closure_warnings.harbinger_lead_time, closure_warnings_sql.LEAD_TIMES, False),
        (closure_warnings.closure_watchlist, closure_warnings_sql.WATCHLIST, True),
        (closure_warnings.harbinger_hit_rates, closure_warnings_sql.HIT_RATES, False),
        (harbingers.project_reviews, loading_sql.PROJECT_REVIEWS, False),
        (harbingers.project_businesses, loading_sql.PROJECT_BUSINESSES, False),
        (loading.read_review_lines, loading_sql.REVIEW_LINES, False),
        (raw.scan_reviews, loading_sql.SCAN_REVIEWS, False),
        (raw.scan_users, loading_sql.SCAN_USERS, False),
        (raw.scan_businesses, loading_sql.SCAN_BUSINESSES, False),
    ],
)
def test_matches_reference_sql(spark, data, job, sql, ordered):
    folder = data_dir(data)
    got = rows(job(spark, folder))
    want = duck(folder).execute(sql).fetchall()
    if not ordered:
        got, want = sorted(got, key=str), sorted(want, key=str)
    assert got == want


def test_named_database_is_created(spark, tmp_path):
    name = f"named_{uuid.uuid4().hex[:8]}"
    folder = _delivery(tmp_path, spark, CLEAN_BUSINESSES, CLEAN_REVIEWS)
    assert rows(loading.load_tables(spark, folder, database=name)) == []
    assert spark.catalog.databaseExists(name)
    assert len(rows(tables.read_table(spark, "reviews_table", name))) == 3


def test_files_with_the_sites_own_names_and_broken_lines(spark, tmp_path):
    sound = [
        '{"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 2, "text": "caf\\u00e9 {"}',
        ' {"stars": 1.0, "user_id": "u2", "new": {"a": [1]}, "business_id": "b1", "review_id": "r2"}\t',
        '{"review_id": null}',
    ]
    # Made up for the test: every way in which a line can be broken.
    broken = [
        sound[0] + sound[1], sound[0] + ", " + sound[1], sound[0][:40], '{"review_id": "r3", "stars": "4"}', '{"review_id": 5}',
        "{'review_id': 'r3'}", '{"stars": NaN}', '[{"review_id": "r3"}]', '"{}"', "null", "no object", sound[0] + "] [", sound[2] + "x",
        '{"review_id": "a" "b"}',
    ]
    (tmp_path / "review.json").write_text("\n".join([*sound, "", " \t", *broken]) + "\n")
    (tmp_path / "business.json").write_text('{"business_id": "b1", "name": "One", "is_open": 0}\n')
    parsed = rows(raw.parsed_review_lines(raw.review_lines(spark, str(tmp_path), "json")))
    assert [r[:4] for r in parsed if r[4] is None] == [("r1", "u1", "b1", 2.0), ("r2", "u2", "b1", 1.0), (None, None, None, None)]
    assert [r[4] for r in parsed if r[4] is not None] == broken
    assert all(r[:4] == (None,) * 4 for r in parsed if r[4] is not None)
    assert rows(harbingers.harbingers_of_closure(spark, str(tmp_path), fmt="json", preview=False))[0][1] == 1
    out = str(tmp_path / "quarantine")
    db = loading.load_tables_setting_aside(spark, str(tmp_path), fmt="json", quarantine_path=out)
    assert sorted(rows(tables.read_table(spark, "reviews_table", db))) == [("r1", "u1", "b1", 2), ("r2", "u2", "b1", 1)]
    assert sorted(r[0] for r in spark.read.text(f"{out}/broken_review_lines").collect()) == sorted(broken)

"""Harbinger jobs: rank users by the closed businesses they rated badly, and related views.

Every job takes the session and the folder holding the raw deliveries. The ranking job
can instead read the keyed stored tables (``source="tables"``); one switch chooses the
source for both inputs, and both sources are projected to the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import storage
from revlens.functions.reviews import is_bad
from revlens.operators import harbingers as ops
from revlens.sources import raw, tables
from revlens.sources.files import HARBINGERS_CSV, RANKING_SCHEMA, read_result_csv, write_csv

SOURCES = ("files", "tables")


def load_inputs(
    spark: SparkSession,
    input_path: str | None,
    *,
    source: str = "files",
    database: str | None = None,
    fmt: str = "parquet",
) -> tuple[DataFrame, DataFrame]:
    """``(businesses, reviews)`` from the raw files or from the stored tables."""
    if source == "files":
        businesses = raw.read_businesses(spark, input_path, fmt)
        reviews = raw.read_reviews(spark, input_path, fmt)
    elif source == "tables":
        businesses = tables.read_table(spark, "businesses_table", database)
        reviews = tables.read_table(spark, "reviews_table", database)
    else:
        raise ValueError(f"unknown source {source!r}; expected one of {SOURCES}")
    return (
        businesses.select("business_id", "is_open", "name"),
        reviews.select("review_id", "user_id", "business_id", "stars"),
    )


def harbinger_ranking(
    spark: SparkSession,
    input_path: str | None,
    *,
    source: str = "files",
    database: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """The ranking ``(user_id, count)``, largest first, without writing it anywhere."""
    businesses, reviews = load_inputs(spark, input_path, source=source, database=database, fmt=fmt)
    return ops.harbinger_ranking(businesses, reviews)


def harbingers_of_closure(
    spark: SparkSession,
    input_path: str | None,
    *,
    output_path: str | None = None,
    source: str = "files",
    database: str | None = None,
    fmt: str = "parquet",
    preview: bool = True,
) -> DataFrame:
    """Rank users by closed businesses rated below three stars, and write the ranking.

    The ranking is computed once and checkpointed to the shared checkpoint folder; the
    CSV folder ``harbingers.csv`` under ``output_path`` (a fresh folder under the
    checkpoint folder when none is given), the 20-row preview and the returned frame are
    all read from that checkpoint. The write fails if the folder already exists.
    """
    storage.ensure_checkpoint_dir(spark)
    ranking = harbinger_ranking(spark, input_path, source=source, database=database, fmt=fmt)
    ranking = ranking.checkpoint(eager=True)
    if output_path is None:
        output_path = storage.new_run_folder(spark, "harbingers")
    write_csv(ranking, f"{output_path.rstrip('/')}/{HARBINGERS_CSV}")
    if preview:
        ops.top_harbingers(ranking).show(20, truncate=False)
    return ranking


def written_ranking(spark: SparkSession, input_path: str, *, output_path: str | None = None) -> DataFrame:
    """Write the ranking as ``harbingers.csv`` and read the written folder back."""
    if output_path is None:
        output_path = storage.new_run_folder(spark, "harbingers")
    harbingers_of_closure(spark, input_path, output_path=output_path, preview=False)
    return read_result_csv(spark, f"{output_path.rstrip('/')}/{HARBINGERS_CSV}", RANKING_SCHEMA)


def project_reviews(spark: SparkSession, input_path: str) -> DataFrame:
    """The raw review columns a stored review table keeps."""
    return raw.read_reviews(spark, input_path).select("stars", "business_id", "user_id", "review_id")


def project_businesses(spark: SparkSession, input_path: str) -> DataFrame:
    """The raw business columns a stored business table keeps."""
    return raw.read_businesses(spark, input_path).select("is_open", "business_id", "name")


def closures_per_user(spark: SparkSession, input_path: str) -> DataFrame:
    """Matched closed listings per user, unsorted."""
    businesses, reviews = load_inputs(spark, input_path)
    return ops.closures_per_user(ops.closed_business_reviewers(businesses, reviews))


def top_harbingers(spark: SparkSession, input_path: str, *, k: int = 20) -> DataFrame:
    """The first ``k`` rows of the ranking (20 by default)."""
    return ops.top_harbingers(harbinger_ranking(spark, input_path), k)


def top_harbinger(spark: SparkSession, input_path: str) -> DataFrame:
    """The single user at the head of the ranking, or no row when nobody qualifies."""
    return ops.top_harbingers(harbinger_ranking(spark, input_path), 1)


def bad_reviews(spark: SparkSession, input_path: str) -> DataFrame:
    """Distinct (business, reviewer) pairs rated strictly below three stars."""
    return ops.bad_reviews(raw.read_reviews(spark, input_path))


def closed_businesses(spark: SparkSession, input_path: str) -> DataFrame:
    """Closed business listings with their names, not deduplicated."""
    return ops.closed_businesses(raw.read_businesses(spark, input_path))


def closed_business_reviewers(spark: SparkSession, input_path: str) -> DataFrame:
    """Every closed listing paired with each user who rated it below three stars."""
    businesses, reviews = load_inputs(spark, input_path)
    return ops.closed_business_reviewers(businesses, reviews)


def closure_bad_reviewer_counts(spark: SparkSession, input_path: str) -> DataFrame:
    """For each closed business, how many distinct users rated it below three stars."""
    businesses, reviews = load_inputs(spark, input_path)
    return ops.bad_reviewers_per_closed_business(businesses, reviews)


# Relative standard deviation asked of the HyperLogLog++ sketches: 1% keeps every
# estimate well inside a 5% error band (5 standard deviations).
APPROX_RSD = 0.01
# Two to this power registers per business: a standard deviation below 1%.
SKETCH_BITS = 14


def approx_harbinger_users(spark: SparkSession, input_path: str, *, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated number of distinct users who rated at least one closed business badly.

    No pair de-duplication and no per-user shuffle: bad reviews are semi-joined to the
    closed business ids and folded into one HyperLogLog++ sketch per task, merged once.
    """
    businesses, reviews = load_inputs(spark, input_path)
    closed_ids = ops.closed_businesses(businesses).select("business_id")
    bad = reviews.where(is_bad(F.col("stars"))).join(closed_ids, "business_id", "left_semi")
    return bad.agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate")
    )


def approx_bad_reviewers_per_business(
    spark: SparkSession, input_path: str, *, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimated distinct bad reviewers for each closed business (0 when there are none).

    The sketches stay small, and all but exact, for businesses with few reviewers.
    """
    businesses, reviews = load_inputs(spark, input_path)
    closed_ids = ops.closed_businesses(businesses).select("business_id").distinct()
    sketches = (
        reviews.where(is_bad(F.col("stars")))
        .join(closed_ids, "business_id", "left_semi")
        .groupBy("business_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_bits)).alias("estimate"))
    )
    return closed_ids.join(sketches, "business_id", "left").select(
        "business_id",
        F.coalesce(F.col("estimate"), F.lit(0)).cast("double").alias("bad_reviewers_estimate"),
    )


def closures_by_city(spark: SparkSession, input_path: str) -> DataFrame:
    """Where closures and their warning reviews concentrate, per city.

    Cities are compared case-insensitively with surrounding spaces removed (the raw
    names vary in case). Per city: distinct businesses listed, distinct businesses with
    a closed listing, distinct users who rated one of those below three stars, and the
    share of listed businesses that are closed. All counts are grouped aggregations;
    the only join is bad pairs to closed (business, city) pairs.
    """
    businesses = raw.read_businesses(spark, input_path).select(
        "business_id", "is_open", F.lower(F.trim(F.col("city"))).alias("city")
    ).where(F.col("business_id").isNotNull())
    per_city = businesses.groupBy("city").agg(
        F.count_distinct("business_id").alias("businesses"),
        F.count_distinct(F.when(F.col("is_open") == 0, F.col("business_id"))).alias("closed_businesses"),
    )
    closed = businesses.where(F.col("is_open") == 0).select("business_id", "city").distinct()
    warned = (
        ops.bad_reviews(raw.read_reviews(spark, input_path))
        .where(F.col("user_id").isNotNull())
        .join(closed, "business_id")
        .groupBy(F.col("city").alias("__city"))
        .agg(F.count_distinct("user_id").alias("harbingers"))
    )
    # A business without a city forms its own (null) city, so the match is null-safe.
    return per_city.join(warned, F.col("city").eqNullSafe(F.col("__city")), "left").select(
        "city",
        F.col("businesses").cast("bigint").alias("businesses"),
        F.col("closed_businesses").cast("bigint").alias("closed_businesses"),
        F.coalesce("harbingers", F.lit(0)).cast("bigint").alias("harbingers"),
        (F.col("closed_businesses") / F.col("businesses")).alias("closed_share"),
    )

"""Harbingers of closure: users who rated now-closed businesses badly.

The ranking counts, for each user, the closed business listings they rated strictly below
three stars. It counts businesses, not reviews: several bad reviews of one business by one
user count once, a good review never cancels a bad one, and dates are ignored. Business
listings are *not* deduplicated, so a closed business listed twice counts twice, and a
business listed both open and closed counts only through its closed rows.

Plan shape, and why it holds at scale:

* ``bad_reviews`` de-duplicates (business_id, user_id) pairs. The shuffle is hashed on
  both columns, so one very popular business does not land in a single task.
* The join to closed listings is an unhinted equi-join on ``business_id``. Adaptive
  execution turns it into a broadcast join when the closed side is measured small at run
  time, and otherwise splits the popular business's skewed partition.
* The per-user count aggregates partially on the map side before its shuffle, so one
  prolific user costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.reviews import is_bad


def bad_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct (business_id, user_id) pairs rated strictly below three stars.

    Null ids are kept as values; nulls are equal to each other for distinctness.
    """
    return reviews.where(is_bad(F.col("stars"))).select("business_id", "user_id").distinct()


def closed_businesses(businesses: DataFrame) -> DataFrame:
    """Business listings whose ``is_open`` is 0, as listed (not deduplicated)."""
    return businesses.where(F.col("is_open") == F.lit(0)).select("business_id", "name")


def closed_business_reviewers(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every closed listing paired with each user who rated that business badly."""
    closed = closed_businesses(businesses)
    bad = bad_reviews(reviews)
    return closed.join(bad, "business_id", "inner").select("business_id", "name", "user_id")


def closures_per_user(pairs: DataFrame) -> DataFrame:
    """Matched (closed listing, bad pair) rows counted per user; a null user is one group."""
    return pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("count"))


def sort_ranking(counts: DataFrame) -> DataFrame:
    """Highest count first; ties by user id ascending in binary order, null first."""
    return counts.orderBy(F.col("count").desc(), F.col("user_id").asc_nulls_first())


def harbinger_ranking(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """The full ranking ``(user_id, count)``, largest first."""
    return sort_ranking(closures_per_user(closed_business_reviewers(businesses, reviews)))


def top_harbingers(ranking: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` rows of the ranking (a top-k, planned as a take-ordered)."""
    return ranking.limit(k)


def bad_reviewers_per_closed_business(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """For each closed business id, how many distinct users rated it badly (0 if none).

    The reverse view of the ranking: a business listed closed twice still gives one row.
    """
    closed_ids = closed_businesses(businesses).select("business_id").distinct()
    per_business = (
        bad_reviews(reviews)
        .where(F.col("user_id").isNotNull())
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("bad_reviewers"))
    )
    return closed_ids.join(per_business, "business_id", "left").select(
        "business_id", F.coalesce("bad_reviewers", F.lit(0)).cast("bigint").alias("bad_reviewers")
    )

"""Jobs that weigh harbingers' bad reviews as warnings: how early, how reliable, and of whom.

All of them read the raw reviews and businesses; the lead times also read the log of closings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.reviews import as_day, is_bad
from revlens.operators import harbingers as ops
from revlens.sources import raw


def harbinger_lead_time(spark: SparkSession, input_path: str) -> DataFrame:
    """How many days before each closing a user's bad reviews of the business came.

    A review warns of the business's first closing on or after its date.
    """
    closed = ops.closed_businesses(raw.read_businesses(spark, input_path)).select("business_id").distinct()
    closings = (
        raw.read_closures(spark, input_path)
        .select("business_id", as_day(F.col("closed_on")).alias("day"))
        .where(F.col("day").isNotNull())
        .join(closed, "business_id", "left_semi")
        .groupBy("business_id")
        .agg(F.collect_set("day").alias("days"))  # a business closes a few times at most
    )
    reviews = raw.read_reviews(spark, input_path)
    warnings = reviews.where(is_bad(F.col("stars")) & F.col("user_id").isNotNull()).select(
        "user_id", "business_id", as_day(F.col("date")).alias("warned")
    )
    return (
        warnings.join(closings, "business_id")
        .withColumn("closed_on", F.array_min(F.filter("days", lambda day: day >= F.col("warned"))))
        .where(F.col("closed_on").isNotNull())
        .groupBy("user_id", "business_id", "closed_on")
        .agg(F.min("warned").alias("first"), F.max("warned").alias("last"))
        .select(
            "user_id",
            "business_id",
            "closed_on",
            F.datediff("closed_on", "first").cast("bigint").alias("longest_lead_days"),
            F.datediff("closed_on", "last").cast("bigint").alias("shortest_lead_days"),
        )
    )


def closure_watchlist(spark: SparkSession, input_path: str) -> DataFrame:
    """Open businesses by how many known harbingers of closure rated them below three stars."""
    businesses, reviews = raw.read_businesses(spark, input_path), raw.read_reviews(spark, input_path)
    harbingers = (
        ops.closures_per_user(ops.closed_business_reviewers(businesses, reviews))
        .where(F.col("user_id").isNotNull())
        .withColumnRenamed("count", "closures")
    )
    still_open = (
        businesses.groupBy("business_id")
        .agg(F.max("is_open").alias("most"), F.count_if(F.col("is_open") == 0).alias("closed"))
        .where((F.col("most") == 1) & (F.col("closed") == 0))
        .select("business_id")
    )
    return (
        ops.bad_reviews(reviews)
        .where(F.col("user_id").isNotNull())
        .join(still_open, "business_id", "left_semi")
        .join(harbingers, "user_id", "left")
        .groupBy("business_id")
        .agg(
            F.count("closures").alias("harbingers"),
            F.sum("closures").cast("bigint").alias("closures"),
            F.count(F.lit(1)).alias("bad_reviewers"),
        )
        .where(F.col("harbingers") > 0)
        .orderBy(F.col("harbingers").desc(), F.col("closures").desc(), "business_id")
    )


def harbinger_hit_rates(spark: SparkSession, input_path: str) -> DataFrame:
    """How often the businesses a user rated badly closed, against those they rated well."""
    businesses = (
        raw.read_businesses(spark, input_path)
        .where(F.col("is_open").isNotNull())
        .groupBy("business_id")
        .agg(F.max((F.col("is_open") == 0).cast("int")).alias("closed"))
    )
    rated = (
        raw.read_reviews(spark, input_path)
        .where(F.col("user_id").isNotNull() & F.col("stars").isNotNull())
        .groupBy("user_id", "business_id")
        .agg(F.max(is_bad(F.col("stars"))).alias("bad"))
        .join(businesses, "business_id")
    )
    counts = rated.groupBy("user_id").agg(
        F.count_if("bad").alias("bad_rated"),
        F.count_if(F.col("bad") & (F.col("closed") == 1)).alias("bad_closed"),
        F.count_if(~F.col("bad")).alias("well_rated"),
        F.count_if(~F.col("bad") & (F.col("closed") == 1)).alias("well_closed"),
    )
    return counts.where(F.col("bad_rated") > 0).select(
        "*",
        (F.col("bad_closed") / F.col("bad_rated")).alias("bad_closed_share"),
        F.when(F.col("well_rated") > 0, F.col("well_closed") / F.col("well_rated")).alias("well_closed_share"),
    )

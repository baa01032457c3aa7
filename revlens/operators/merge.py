"""Deciding which rows of a review delivery a keyed review table can take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.reviews import any_null, is_fractional
from revlens.operators.quality import KEYED_REVIEW_COLUMNS


def delivery_decisions(delivery: DataFrame) -> DataFrame:
    """Each distinct delivery row with the reason it is not applied, or null if it is.

    Rows equal in the keyed columns count as one. A review id is applied when it has
    exactly one such row and that row is usable (every keyed column set, whole stars).
    Otherwise its rows are refused as ``null_field``, ``fractional_stars`` or
    ``conflicting_key``.
    """
    rows = delivery.select(*KEYED_REVIEW_COLUMNS).distinct()
    per_id = (
        rows.where(F.col("review_id").isNotNull())
        .groupBy(F.col("review_id").alias("__id"))
        .agg(F.count(F.lit(1)).alias("__rows"))
    )
    decided = rows.join(per_id, F.col("review_id") == F.col("__id"), "left")
    reason = (
        F.when(any_null(KEYED_REVIEW_COLUMNS), F.lit("null_field"))
        .when(is_fractional(F.col("stars")), F.lit("fractional_stars"))
        .when(F.col("__rows") > 1, F.lit("conflicting_key"))
    )
    return decided.select(*KEYED_REVIEW_COLUMNS, reason.alias("reason"))


def applied_rows(decisions: DataFrame) -> DataFrame:
    """The delivery rows to store, one per review id, stars as BIGINT."""
    return decisions.where(F.col("reason").isNull()).select(
        "review_id", "user_id", "business_id", F.col("stars").cast("bigint").alias("stars")
    )

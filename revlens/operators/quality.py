"""Data-quality checks that stand in for the keys and NOT NULL columns of the stored tables.

File-based tables accept repeated keys and nulls without complaint, so every load runs
these checks first and refuses the delivery before it touches a table. Each check is one
aggregation: only a handful of counts ever reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.reviews import any_null, is_fractional, is_usable

KEYED_REVIEW_COLUMNS = ("review_id", "user_id", "business_id", "stars")


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Non-null key values found on two or more rows, with their row counts."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
    )


def null_counts(df: DataFrame, columns) -> DataFrame:
    """One row per named column with how many rows hold a null there (zero included)."""
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    return counts.unpivot([], list(columns), "column_name", "null_count").select(
        "column_name", F.col("null_count").cast("bigint").alias("null_count")
    )


def fractional_star_rows(reviews: DataFrame) -> DataFrame:
    """Review rows whose rating is set but not a whole number; repeats each appear."""
    return reviews.where(is_fractional(F.col("stars"))).select("review_id", "stars")


def rows_without_match(
    rows: DataFrame, column: str, reference: DataFrame, reference_column: str
) -> DataFrame:
    """Rows whose non-null ``column`` equals no value of ``reference_column``.

    A left anti join: the reference side is reduced to its key column, and adaptive
    execution broadcasts it when it is measured small or splits a hot key otherwise.
    """
    keys = reference.select(F.col(reference_column).alias("__ref_key"))
    return rows.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__ref_key"), "left_anti"
    )


def relisted_businesses(businesses: DataFrame) -> DataFrame:
    """Business ids whose rows disagree on ``is_open`` (null counts as a value)."""
    is_open = F.col("is_open")
    per_id = businesses.groupBy("business_id").agg(
        F.count_if(is_open == 1).alias("open_rows"),
        F.count_if(is_open == 0).alias("closed_rows"),
        F.count_if(is_open.isNull()).alias("null_rows"),
        F.min(is_open).alias("__lo"),
        F.max(is_open).alias("__hi"),
        F.count(is_open).alias("__set"),
    )
    disagree = (F.col("__lo") != F.col("__hi")) | (
        (F.col("null_rows") > 0) & (F.col("__set") > 0)
    )
    return per_id.where(disagree).select(
        "business_id",
        F.col("open_rows").cast("bigint").alias("open_rows"),
        F.col("closed_rows").cast("bigint").alias("closed_rows"),
        F.col("null_rows").cast("bigint").alias("null_rows"),
    )


def check_report(
    df: DataFrame, *, required, key: str | None = None, fractional: str | None = None
) -> DataFrame:
    """All load checks of one input as ``(check, column_name, violations)`` rows > 0.

    * ``null``: rows with a null in a required column;
    * ``fractional``: rows whose rating is set but not whole;
    * ``repeated_key``: distinct non-null key values on more than one row.

    One pass computes the null and fractional counts; the key check is one aggregation
    on the key with partial (map-side) counting.
    """
    row_checks = [F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in required]
    if fractional:
        row_checks.append(F.count_if(is_fractional(F.col(fractional))).alias(f"fractional:{fractional}"))
    counts = df.agg(*row_checks)
    parts = [
        counts.unpivot([], counts.columns, "tag", "violations").select(
            F.split("tag", ":").getItem(0).alias("check"),
            F.split("tag", ":").getItem(1).alias("column_name"),
            F.col("violations").cast("bigint").alias("violations"),
        )
    ]
    if key:
        parts.append(
            key_violations(df.select(key), key).agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit("repeated_key").alias("check"),
                F.lit(key).alias("column_name"),
                F.col("violations").cast("bigint").alias("violations"),
            )
        )
    report = reduce(DataFrame.unionByName, parts)
    return report.where(F.col("violations") > 0)


def quarantine_reasons(reviews: DataFrame) -> DataFrame:
    """Each review row with the first reason a keyed load would refuse it, or null.

    Reasons in order: ``null_field`` (a required column is null), ``fractional_stars``,
    ``repeated_key`` (its review id is on more than one row that passed the earlier
    checks, exact repeats included, every such row marked).
    """
    staged = reviews.select(*KEYED_REVIEW_COLUMNS).withColumn(
        "__early",
        F.when(any_null(KEYED_REVIEW_COLUMNS), F.lit("null_field")).when(
            is_fractional(F.col("stars")), F.lit("fractional_stars")
        ),
    )
    early, passed = staged.where(F.col("__early").isNotNull()), staged.where(F.col("__early").isNull())
    repeated = key_violations(passed, "review_id").select(F.col("review_id").alias("__repeated_id"))
    # Only rows that passed are joined: the many rows without an id would meet in one task.
    checked = passed.join(repeated, F.col("review_id") == F.col("__repeated_id"), "left").select(
        *KEYED_REVIEW_COLUMNS, F.when(F.col("__repeated_id").isNotNull(), F.lit("repeated_key")).alias("reason")
    )
    return early.withColumnRenamed("__early", "reason").unionByName(checked)


def conflicting_review_ids(reviews: DataFrame) -> DataFrame:
    """Review ids carrying more than one distinct usable row (``review_id`` only)."""
    usable = reviews.select(*KEYED_REVIEW_COLUMNS).where(is_usable(KEYED_REVIEW_COLUMNS))
    return key_violations(usable.distinct(), "review_id").select("review_id")


def keyed_review_rows(
    reviews: DataFrame, conflicting: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split review rows into those a keyed table keeps and those it sets aside.

    Kept: usable rows (every keyed column set, whole stars) whose review id carries
    exactly one distinct usable row once rows equal in the four keyed columns are
    counted as one; stars become BIGINT. Set aside, with a reason: unusable rows
    (``null_field`` / ``fractional_stars``) and every row of an id with several distinct
    usable rows (``conflicting_key``). ``conflicting`` may pass those ids ready-made
    (for instance read back from where a job wrote them once).
    """
    rows = reviews.select(*KEYED_REVIEW_COLUMNS)
    usable = rows.where(is_usable(KEYED_REVIEW_COLUMNS))
    if conflicting is None:
        conflicting = conflicting_review_ids(reviews)
    conflicting = conflicting.select(F.col("review_id").alias("__conflict_id"))
    kept = usable.distinct().join(
        conflicting, F.col("review_id") == F.col("__conflict_id"), "left_anti"
    ).select(
        "review_id", "user_id", "business_id", F.col("stars").cast("bigint").alias("stars")
    )
    refused_unusable = rows.where(~is_usable(KEYED_REVIEW_COLUMNS)).withColumn(
        "reason",
        F.when(any_null(KEYED_REVIEW_COLUMNS), F.lit("null_field")).otherwise(
            F.lit("fractional_stars")
        ),
    )
    refused_conflict = usable.join(
        conflicting, F.col("review_id") == F.col("__conflict_id"), "left_semi"
    ).withColumn("reason", F.lit("conflicting_key"))
    return kept, refused_unusable.unionByName(refused_conflict)


def keyed_business_rows(businesses: DataFrame) -> DataFrame:
    """Business rows a keyed table keeps: id and open flag set, exact copies collapsed,
    and ids still listed on several rows left out."""
    rows = businesses.where(
        F.col("business_id").isNotNull() & F.col("is_open").isNotNull()
    ).select("business_id", "is_open", "name").distinct()
    conflicting = key_violations(rows, "business_id").select(
        F.col("business_id").alias("__conflict_id")
    )
    return rows.join(conflicting, F.col("business_id") == F.col("__conflict_id"), "left_anti")

"""Keyed-table jobs: checked full loads, delivery appends and upserts, and quality reports.

The stored tables are ``businesses_table`` (key ``business_id``; ``is_open``, ``name``) and
``reviews_table`` (key ``review_id``; ``user_id``, ``business_id``, ``stars`` as BIGINT),
each bucketed on its key (3 buckets unless told otherwise).

Every writing job checks its whole input before it writes anything; a refused load leaves
the stored tables exactly as they were. Only the small check report (a few counts) ever
reaches the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens import storage
from revlens.operators import merge, quality
from revlens.sources import raw, schemas, tables

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("violations", T.LongType()),
    ]
)
DELIVERY_REPORT_SCHEMA = T.StructType(REPORT_SCHEMA.fields[1:])


def prepare_database(spark: SparkSession, database: str | None) -> str:
    """The database to hold the stored tables, created in the session's warehouse if it
    does not exist yet; a fresh one under the shared checkpoint folder if None."""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        return database
    name = f"revlens_{uuid.uuid4().hex[:12]}"
    return tables.create_database(spark, name, storage.new_run_folder(spark, "tables"))


def _business_rows(spark: SparkSession, input_path: str, fmt: str) -> DataFrame:
    return raw.read_businesses(spark, input_path, fmt).select("business_id", "is_open", "name")


def _review_rows(df: DataFrame) -> DataFrame:
    return df.select("review_id", "user_id", "business_id", "stars")


def load_report(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """All checks of a full load as ``(table_name, check, column_name, violations)`` > 0."""
    b = quality.check_report(
        businesses, required=schemas.BUSINESSES_REQUIRED, key=schemas.BUSINESSES_KEY
    ).select(F.lit("businesses").alias("table_name"), "*")
    r = quality.check_report(
        reviews, required=schemas.REVIEWS_REQUIRED, key=schemas.REVIEWS_KEY, fractional="stars"
    ).select(F.lit("reviews").alias("table_name"), "*")
    return b.unionByName(r)


def _as_stored_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        "review_id", "user_id", "business_id", F.col("stars").cast("bigint").alias("stars")
    )


def _replace_both(
    spark: SparkSession, businesses: DataFrame, reviews: DataFrame, database: str, buckets: int
) -> None:
    """Write both tables, then switch to both: a failed write changes neither."""
    versions = [
        tables.write_version(spark, rows, name, key, database=database, buckets=buckets)
        for rows, name, key in (
            (businesses, "businesses_table", schemas.BUSINESSES_KEY),
            (reviews, "reviews_table", schemas.REVIEWS_KEY),
        )
    ]
    tables.switch_to(spark, versions, database)


def load_tables(
    spark: SparkSession,
    input_path: str,
    *,
    database: str | None = None,
    buckets: int = schemas.DEFAULT_BUCKETS,
    fmt: str = "parquet",
) -> DataFrame:
    """Full refresh of both stored tables from the raw files, or nothing at all.

    Both inputs are checked first (nulls in required columns, repeated keys, fractional
    stars). Any violation refuses the whole load and both tables stay as they were; the
    returned report lists the violations. An empty report means both tables were
    replaced in full, inserting columns by name, with stars stored as BIGINT.
    """
    database = prepare_database(spark, database)
    businesses = _business_rows(spark, input_path, fmt)
    reviews = _review_rows(raw.read_reviews(spark, input_path, fmt))
    found = load_report(businesses, reviews).collect()
    if not found:
        _replace_both(spark, businesses, _as_stored_reviews(reviews), database, buckets)
    return spark.createDataFrame(found, REPORT_SCHEMA)


def load_tables_setting_aside(
    spark: SparkSession,
    input_path: str,
    *,
    database: str | None = None,
    quarantine_path: str | None = None,
    buckets: int = schemas.DEFAULT_BUCKETS,
    fmt: str = "parquet",
) -> str:
    """Load the rows a keyed table can hold and set the rest aside; returns the database.

    Kept businesses: id and open flag set, exact copies collapsed, ids still on several
    rows left out. Kept reviews: every keyed column set and whole stars, rows equal in
    the keyed columns collapsed, ids still on several rows left out. Refused review rows
    go to ``quarantine_path`` with a reason. Of a JSON file, the broken lines themselves go there
    too, and nothing is loaded from them.
    """
    database = prepare_database(spark, database)
    businesses = quality.keyed_business_rows(_business_rows(spark, input_path, fmt))
    out = (quarantine_path or storage.new_run_folder(spark, "quarantine")).rstrip("/")
    if fmt == "json":
        reviews = read_review_lines(spark, input_path, quarantine_path=out, fmt=fmt).where("broken_line IS NULL")
    else:
        reviews = raw.read_reviews(spark, input_path, fmt)
    # The conflicting ids are few; written once, both outputs below read them.
    quality.conflicting_review_ids(reviews).write.parquet(f"{out}/conflicting_review_ids")
    kept, refused = quality.keyed_review_rows(reviews, spark.read.parquet(f"{out}/conflicting_review_ids"))
    refused.write.parquet(f"{out}/reviews")
    _replace_both(spark, businesses, kept, database, buckets)
    return database


def stored_reviews(spark: SparkSession, input_path: str, *, database: str | None = None) -> DataFrame:
    """The keyed review table loaded from the raw files, read back from the catalog."""
    database = load_tables_setting_aside(spark, input_path, database=database)
    return tables.read_table(spark, "reviews_table", database)


def stored_businesses(spark: SparkSession, input_path: str, *, database: str | None = None) -> DataFrame:
    """The keyed business table loaded from the raw files, read back from the catalog."""
    database = load_tables_setting_aside(spark, input_path, database=database)
    return tables.read_table(spark, "businesses_table", database)


def harbingers_from_tables(
    spark: SparkSession,
    input_path: str,
    *,
    database: str | None = None,
    output_path: str | None = None,
    preview: bool = True,
) -> DataFrame:
    """The harbinger ranking from the stored, key-checked tables, written as CSV.

    The stored tables are loaded from the raw files first, keeping the rows a keyed table
    can hold; the ranking then reads both inputs from the catalog.
    """
    from revlens.plans.harbingers import harbingers_of_closure

    database = load_tables_setting_aside(spark, input_path, database=database)
    return harbingers_of_closure(
        spark, None, source="tables", database=database, output_path=output_path, preview=preview
    )


def delivery_report(delivery: DataFrame, stored: DataFrame) -> DataFrame:
    """Checks of a review delivery against the stored table, ``(check, column_name, violations)``.

    ``stored_key`` counts distinct delivery review ids already in the table.
    """
    rows = quality.check_report(
        delivery, required=schemas.REVIEWS_REQUIRED, key=schemas.REVIEWS_KEY, fractional="stars"
    )
    clash = (
        delivery.where(F.col("review_id").isNotNull())
        .select("review_id")
        .distinct()
        .join(stored.select("review_id"), "review_id", "left_semi")
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(
            F.lit("stored_key").alias("check"),
            F.lit("review_id").alias("column_name"),
            F.col("violations").cast("bigint").alias("violations"),
        )
        .where(F.col("violations") > 0)
    )
    return rows.unionByName(clash)


def append_review_delivery(
    spark: SparkSession, input_path: str, *, database: str, name: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Append the later review delivery to the stored ``reviews_table``, or refuse it whole.

    The delivery's columns are matched by name. If any check fails the table is unchanged
    and the report lists why; an empty report means every delivery row was appended.
    ``name`` is what ``withdraw_delivery`` knows the delivery by.
    """
    delivery = _review_rows(raw.read_review_updates(spark, input_path, fmt))
    while True:
        found = delivery_report(delivery, tables.read_table(spark, "reviews_table", database)).collect()
        if not found:
            try:
                tables.insert_by_name(spark, _as_stored_reviews(delivery), "reviews_table", database, name=name)
            except tables.StoredKeysError:  # another job has just stored one of the ids: report it
                continue
        return spark.createDataFrame(found, DELIVERY_REPORT_SCHEMA)


def upsert_review_delivery(
    spark: SparkSession,
    input_path: str,
    *,
    database: str,
    name: str | None = None,
    quarantine_path: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Merge the later review delivery into the stored ``reviews_table``; returns the new table.

    Applied delivery rows insert new reviews or replace the stored row of their id;
    every other delivery row goes to the quarantine with its reason and leaves the
    stored row alone. Running the same delivery again changes nothing.
    """
    delivery = raw.read_review_updates(spark, input_path, fmt)
    return upsert_reviews(spark, delivery, database=database, name=name, quarantine_path=quarantine_path)


def upsert_reviews(
    spark: SparkSession,
    delivery: DataFrame,
    *,
    database: str,
    name: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Apply one review delivery to ``reviews_table`` in ``database`` (see above).

    The per-row decisions are written once; the quarantine and the merge both read them,
    so the delivery is scanned and de-duplicated a single time. Only the table's buckets
    in which a row changes are written anew. ``name`` is what ``withdraw_delivery`` knows the
    delivery by.
    """
    if quarantine_path is None:
        quarantine_path = storage.new_run_folder(spark, "quarantine")
    out = quarantine_path.rstrip("/")
    merge.delivery_decisions(delivery).write.parquet(f"{out}/review_delivery_decisions")
    decisions = spark.read.parquet(f"{out}/review_delivery_decisions")
    decisions.where(F.col("reason").isNotNull()).write.parquet(f"{out}/review_delivery")
    applied = tables.as_targets(merge.applied_rows(decisions), schemas.REVIEWS_KEY)
    tables.change_rows(spark, applied, "reviews_table", database=database, name=name)
    return tables.read_table(spark, "reviews_table", database)


def withdraw_delivery(spark: SparkSession, name: str, *, database: str) -> DataFrame:
    """Take one review delivery back out of ``reviews_table``; returns the new table.

    The table is left as if that delivery had never come, but all others had: reviews that
    only it brought go, and those that it replaced are back, unless a later delivery replaced
    them again. Any session can withdraw what another has merged, once or several times.
    """
    tables.withdraw_change(spark, name, "reviews_table", database=database)
    return tables.read_table(spark, "reviews_table", database)


def read_review_lines(
    spark: SparkSession, input_path: str, *, quarantine_path: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """The reviews of a file read line by line, with the own text of every broken line.

    Broken lines are also written, unchanged, as text files to ``broken_review_lines`` under
    ``quarantine_path``, where they can be mended or sent back.
    """
    out = (quarantine_path or storage.new_run_folder(spark, "quarantine")).rstrip("/")
    raw.parsed_review_lines(raw.review_lines(spark, input_path, fmt)).write.parquet(f"{out}/parsed_review_lines")
    parsed = spark.read.parquet(f"{out}/parsed_review_lines")
    parsed.where("broken_line IS NOT NULL").select("broken_line").write.text(f"{out}/broken_review_lines")
    return parsed


def quarantine_reviews(
    spark: SparkSession, input_path: str, *, output_path: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Split raw reviews into rows a keyed load accepts and rows it refuses.

    Accepted rows go to ``outcome=accepted`` and refused rows, each with its first failing
    reason, to ``outcome=refused`` under ``output_path``; the returned frame reads both back.
    """
    labelled = quality.quarantine_reasons(raw.read_reviews(spark, input_path, fmt))
    if output_path is None:
        output_path = storage.new_run_folder(spark, "quarantine")
    outcome = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("refused"))
    labelled.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(output_path)
    return spark.read.parquet(output_path).select(*labelled.columns)


def review_key_violations(spark: SparkSession, input_path: str) -> DataFrame:
    """Review ids found on more than one review row, with their row counts."""
    return quality.key_violations(raw.read_reviews(spark, input_path).select("review_id"), "review_id").select(
        "review_id", F.col("count").cast("bigint").alias("count")
    )


def business_key_violations(spark: SparkSession, input_path: str) -> DataFrame:
    """Business ids listed on more than one business row, with their row counts."""
    return quality.key_violations(
        raw.read_businesses(spark, input_path).select("business_id"), "business_id"
    ).select("business_id", F.col("count").cast("bigint").alias("count"))


def review_null_violations(spark: SparkSession, input_path: str) -> DataFrame:
    """Nulls in each column the stored review table requires."""
    return quality.null_counts(raw.read_reviews(spark, input_path), ("stars", "review_id", "user_id", "business_id"))


def business_null_violations(spark: SparkSession, input_path: str) -> DataFrame:
    """Nulls in each column the stored business table requires."""
    return quality.null_counts(raw.read_businesses(spark, input_path), ("is_open", "business_id"))


def fractional_star_reviews(spark: SparkSession, input_path: str) -> DataFrame:
    """Review rows whose rating is not a whole number."""
    return quality.fractional_star_rows(raw.read_reviews(spark, input_path))


def reviews_without_business(spark: SparkSession, input_path: str) -> DataFrame:
    """Review rows naming a business that is not listed at all."""
    return quality.rows_without_match(
        raw.read_reviews(spark, input_path), "business_id", raw.read_businesses(spark, input_path), "business_id"
    ).select("review_id", "business_id")


def reviews_without_user(spark: SparkSession, input_path: str) -> DataFrame:
    """Review rows written by an account with no user row."""
    return quality.rows_without_match(
        raw.read_reviews(spark, input_path), "user_id", raw.read_users(spark, input_path), "user_id"
    ).select("review_id", "user_id")


def relisted_businesses(spark: SparkSession, input_path: str) -> DataFrame:
    """Business ids whose listings disagree on whether the business is open."""
    return quality.relisted_businesses(raw.read_businesses(spark, input_path))


"""Readers for the raw deliveries: businesses, reviews, users and later review deliveries.

A delivery folder holds one file (or folder of part files) per table, named after the
table: ``reviews.parquet``, ``businesses.json`` and so on. JSON files may also have the names
that the site gives them, ``review.json``, ``business.json`` and ``user.json``. Every read passes
a declared schema, so there is no inference pass, columns match by name, and a line that failed
to parse stays as a row of nulls for the checks to see. ``review_lines`` keeps its text too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import storage
from revlens.sources import schemas

FORMATS = ("parquet", "json")
#: Other names of the JSON files.
OTHER_NAMES = {"reviews": "review", "businesses": "business", "users": "user"}
#: A JSON reader that accepts JSON only, without the extensions that Spark allows by default.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def table_path(input_path: str, table: str, fmt: str = "parquet") -> str:
    if fmt not in FORMATS:
        raise ValueError(f"unknown raw format {fmt!r}; expected one of {FORMATS}")
    return f"{input_path.rstrip('/')}/{table}.{fmt}"


def found_path(spark: SparkSession, input_path: str, table: str, fmt: str = "parquet") -> str:
    """The path of a table's file under the name that it has in ``input_path``."""
    path = table_path(input_path, table, fmt)
    if fmt == "json" and table in OTHER_NAMES and not storage.path_exists(spark, path):
        other = table_path(input_path, OTHER_NAMES[table], fmt)
        if storage.path_exists(spark, other):
            return other
    return path


def read_raw(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "json":
        # PERMISSIVE keeps a malformed line as a row of nulls instead of failing the read.
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.parquet(path)


def read_reviews(spark: SparkSession, input_path: str, fmt: str = "parquet") -> DataFrame:
    return read_raw(spark, found_path(spark, input_path, "reviews", fmt), schemas.REVIEWS, fmt)


def parsed_review_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(review_id, user_id, business_id, stars, broken_line)`` of each line that isn't blank.

    A sound line is one JSON object, white space around it aside, whose ids are strings and whose
    rating is a number; each may be null or missing, and other fields don't matter. Of any
    other line nothing is read: it comes back unchanged as ``broken_line``.
    """
    ids = ("review_id", "user_id", "business_id")
    line = F.col(line_col)
    # Spark's parser stops after the first value and would not see what follows it. As an array
    # with an object of ours at the end, which no line can forge, all of the line has to be right.
    end = f"end_{uuid.uuid4().hex}"
    fields = ", ".join(f"{name}: variant" for name in (*ids, "stars"))
    parsed = F.from_json(
        F.concat(F.lit("["), line, F.lit(f', {{"{end}": true}}]')), f"array<struct<{fields}, {end}: boolean>>", _STRICT
    )
    read = lines.where(~line.rlike(r"\A[ \t\r\n]*\z")).select(line.alias("line"), parsed.alias("parsed"))
    first = read.select("line", F.get("parsed", F.lit(0)).alias("o"), (F.size("parsed") == 2) & F.get("parsed", F.lit(1))[end])
    first = first.toDF("line", "o", "whole")

    def has_type(name: str, types: str) -> Column:
        return F.coalesce(F.schema_of_variant(F.col("o")[name]), F.lit("VOID")).rlike(f"^({types}|VOID)")

    sound = F.coalesce(F.col("whole") & F.col("o").isNotNull(), F.lit(False)) & has_type("stars", "BIGINT|DECIMAL|DOUBLE")
    for name in ids:
        sound &= has_type(name, "STRING")
    value = lambda name, kind: F.when(F.col("sound"), F.try_variant_get(F.col("o")[name], "$", kind)).alias(name)
    return first.withColumn("sound", sound).select(
        *[value(name, "string") for name in ids], value("stars", "double"), F.when(~F.col("sound"), F.col("line")).alias("broken_line")
    )


def review_lines(spark: SparkSession, input_path: str, fmt: str = "parquet") -> DataFrame:
    """The lines of a review file as they arrived: a ``line`` column of the ``review_lines``
    table, or with ``fmt="json"`` the review file itself."""
    if fmt == "json":
        path = found_path(spark, input_path, "reviews", fmt)
        return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    return spark.read.parquet(table_path(input_path, "review_lines", fmt)).select("line")


def read_review_updates(spark: SparkSession, input_path: str, fmt: str = "parquet") -> DataFrame:
    """A later review delivery; its columns may come in any order and are matched by name."""
    return read_raw(spark, found_path(spark, input_path, "review_updates", fmt), schemas.REVIEWS, fmt)


def read_businesses(spark: SparkSession, input_path: str, fmt: str = "parquet") -> DataFrame:
    return read_raw(spark, found_path(spark, input_path, "businesses", fmt), schemas.BUSINESSES, fmt)


def read_users(spark: SparkSession, input_path: str, fmt: str = "parquet") -> DataFrame:
    return read_raw(spark, found_path(spark, input_path, "users", fmt), schemas.USERS, fmt)


def read_user_updates(spark: SparkSession, input_path: str, fmt: str = "parquet") -> DataFrame:
    """Later deliveries of user rows, stacked and numbered by ``delivery``."""
    return read_raw(
        spark, found_path(spark, input_path, "user_updates", fmt), "delivery long, user_id string, friends string", fmt
    )


def read_closures(spark: SparkSession, input_path: str, fmt: str = "parquet") -> DataFrame:
    """The log of closings, kept apart from the business listing."""
    return read_raw(spark, found_path(spark, input_path, "closures", fmt), "business_id string, closed_on string", fmt)


def scan_reviews(spark: SparkSession, input_path: str, fmt: str = "parquet") -> DataFrame:
    """Every raw review row with its nine declared columns, nothing dropped or cast away."""
    return read_reviews(spark, input_path, fmt).select(*schemas.REVIEWS.fieldNames())


def scan_businesses(spark: SparkSession, input_path: str, fmt: str = "parquet") -> DataFrame:
    """The business fields the jobs use plus one nested leaf, the parking-lot flag.

    A null ``attributes`` or ``BusinessParking`` struct yields a null leaf.
    """
    return read_businesses(spark, input_path, fmt).select(
        "business_id",
        "name",
        "is_open",
        "categories",
        F.col("attributes.BusinessParking.lot").alias("parking_lot"),
    )


def scan_users(spark: SparkSession, input_path: str, fmt: str = "parquet") -> DataFrame:
    """User ids with their friend-list text exactly as delivered."""
    return read_users(spark, input_path, fmt).select("user_id", "friends")

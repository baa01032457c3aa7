"""Declared schemas of the raw deliveries and of the keyed stored tables.

Raw reads always pass one of these schemas, so no scan is spent on inference and a
delivery with its columns in another order still lines up by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_B = T.BooleanType()

REVIEWS = T.StructType(
    [
        T.StructField("review_id", _S),
        T.StructField("user_id", _S),
        T.StructField("business_id", _S),
        # Stars are read as double: a whole rating written as 2.0 must survive, and a
        # fractional one must stay visible so that a keyed load can refuse it.
        T.StructField("stars", _D),
        T.StructField("useful", _L),
        T.StructField("funny", _L),
        T.StructField("cool", _L),
        T.StructField("text", _S),
        T.StructField("date", _S),
    ]
)

PARKING = T.StructType(
    [T.StructField(name, _B) for name in ("garage", "street", "validated", "lot", "valet")]
)

ATTRIBUTES = T.StructType(
    [T.StructField("RestaurantsTakeOut", _B), T.StructField("BusinessParking", PARKING)]
)

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

BUSINESSES = T.StructType(
    [
        T.StructField("business_id", _S),
        T.StructField("name", _S),
        T.StructField("neighborhood", _S),
        T.StructField("address", _S),
        T.StructField("city", _S),
        T.StructField("state", _S),
        T.StructField("postal_code", _S),
        T.StructField("latitude", _D),
        T.StructField("longitude", _D),
        T.StructField("stars", _D),
        T.StructField("review_count", _L),
        T.StructField("is_open", _L),
        T.StructField("attributes", ATTRIBUTES),
        T.StructField("categories", T.ArrayType(_S)),
        T.StructField("hours", T.StructType([T.StructField(d, _S) for d in WEEKDAYS])),
    ]
)

COMPLIMENTS = (
    "hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny", "writer", "photos",
)

USERS = T.StructType(
    [
        T.StructField("user_id", _S),
        T.StructField("name", _S),
        T.StructField("review_count", _L),
        T.StructField("member_since", _S),
        T.StructField("friends", _S),
        T.StructField("useful", _L),
        T.StructField("funny", _L),
        T.StructField("cool", _L),
        T.StructField("fans", _L),
        T.StructField("elite", T.ArrayType(_L)),
        T.StructField("average_stars", _D),
    ]
    + [T.StructField(f"compliment_{c}", _L) for c in COMPLIMENTS]
)

# Keyed stored tables. Required columns are listed separately rather than declared
# NOT NULL: file-based tables do not enforce nullability, so the loaders check it.
REVIEWS_TABLE = T.StructType(
    [
        T.StructField("review_id", _S),
        T.StructField("user_id", _S),
        T.StructField("business_id", _S),
        T.StructField("stars", _L),
    ]
)
REVIEWS_KEY = "review_id"
REVIEWS_REQUIRED = ("review_id", "user_id", "business_id", "stars")

BUSINESSES_TABLE = T.StructType(
    [
        T.StructField("business_id", _S),
        T.StructField("is_open", _L),
        T.StructField("name", _S),
    ]
)
BUSINESSES_KEY = "business_id"
BUSINESSES_REQUIRED = ("business_id", "is_open")

# The keyed tables are hash-bucketed on their key into this many buckets by default.
DEFAULT_BUCKETS = 3

"""Result files: rankings written as folders of CSV part files.

Results keep the writer defaults a downstream reader expects: no header, one folder of
part files, and an error when the folder already exists (``mode`` can relax that). The
one change is that leading and trailing blanks are kept, so padded ids survive exactly.
A null and an empty string are both written as an empty field and read back as null.
Sorted results are written without ``coalesce(1)``: the range-partitioned sort writes its
part files in order, so the folder reads back sorted part by part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HARBINGERS_CSV = "harbingers.csv"
GROUPS_CSV = "cliques.csv"

RANKING_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType()), T.StructField("count", T.LongType())]
)
GROUPS_SCHEMA = T.StructType(
    [T.StructField("component", T.StringType()), T.StructField("count", T.LongType())]
)


_KEEP_BLANKS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).options(**_KEEP_BLANKS).csv(path)
    return path


def read_result_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**_KEEP_BLANKS).csv(path)

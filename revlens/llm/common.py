"""Reading tables, keeping intermediate results on shared storage, and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlens import storage


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.

    Raises ValueError in a session without that setting.
    """
    return storage.new_run_folder(spark, name)


def kept(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to shared storage and read back: a lost executor or a second
    reader then costs a file read, not the work behind it."""
    folder = work_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def ranked(frame: DataFrame, *order: Column) -> DataFrame:
    """``frame`` with each row's ``place`` in the whole order, from 1 without gaps.

    Spark sorts into ranges of the order and numbers each range's rows; the ranges' sizes,
    one number for each, turn these into places. Rows equal in ``order`` come in any order.
    """
    range_bits = 33  # as monotonically_increasing_id counts
    numbered = kept(frame.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("place", range_bits).alias("part")
    sizes = dict(numbered.groupBy(part).count().collect())  # a row per range
    before, firsts = 0, []
    for number in sorted(sizes):
        firsts.append((number, before + 1 - (number << range_bits)))
        before += sizes[number]
    shifts = frame.sparkSession.createDataFrame(firsts, "part long, shift long")
    return (
        numbered.withColumn("part", part)
        .join(F.broadcast(shifts), "part")
        .select(*frame.columns, (F.col("place") + F.col("shift")).alias("place"))
    )


def map_batches(
    frame: DataFrame, schema: StructType | str, convert: Callable[[dict[str, list]], dict[str, list]]
) -> DataFrame:
    """Apply ``convert`` to each Arrow batch: columns as lists in, columns as lists out."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for batch in batches:
            made = convert({name: column.to_pylist() for name, column in zip(batch.schema.names, batch.columns)})
            yield pa.RecordBatch.from_arrays([pa.array(made[f.name], f.type) for f in arrow], schema=arrow)

    return frame.mapInArrow(run, schema)

"""Batch entry point: run the chosen jobs in one session and write their result folders.

Jobs:

* ``load`` - full refresh of the keyed stored tables from the raw files (runs first, so
  a harbinger ranking from tables in the same call sees the fresh tables);
* ``merge`` - a later review delivery merged into the stored reviews as they are;
* ``withdraw`` - one merged delivery, by its name, taken back out of the stored reviews;
* ``groups`` - friend-group sizes, written as ``cliques.csv`` under the output folder;
* ``harbingers`` - the harbinger ranking, written as ``harbingers.csv``.

No job chosen means no work. Run from a shell with ``python -m revlens --help``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens import storage
from revlens.plans import groups, harbingers, loading
from revlens.sources import tables

JOBS = ("load", "merge", "withdraw", "groups", "harbingers")
#: The stored tables' database unless another one is named.
DATABASE = "revlens"

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("job", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def run_jobs(
    spark: SparkSession,
    input_path: str,
    *,
    jobs: Sequence[str] = ("groups", "harbingers"),
    output_path: str | None = None,
    checkpoint_dir: str | None = None,
    source: str = "files",
    database: str = DATABASE,
    fmt: str = "parquet",
    set_aside: bool = False,
    delivery: str | None = None,
    preview: bool = True,
) -> DataFrame:
    """Run ``jobs`` and return their results stacked as ``(job, id, count)``.

    Group rows carry the group label as ``id``; harbinger rows carry the user id. Each
    part is also written, in its own order, to its CSV folder under ``output_path``. Rows
    that a load with ``set_aside`` or a merge does not apply go, with a reason, to its
    ``quarantine`` folder; any other load is refused whole if a check fails.
    """
    chosen = [j for j in JOBS if j in set(jobs)]
    unknown = set(jobs) - set(JOBS)
    if unknown:
        raise ValueError(f"unknown jobs {sorted(unknown)}; choose from {JOBS}")
    parts = []
    if not chosen:
        return spark.createDataFrame([], RESULT_SCHEMA)
    if output_path is None:
        output_path = storage.new_run_folder(spark, "batch")
    if "load" in chosen and set_aside:
        loading.load_tables_setting_aside(
            spark, input_path, database=database, quarantine_path=f"{output_path.rstrip('/')}/quarantine", fmt=fmt
        )
    elif "load" in chosen:
        report = loading.load_tables(spark, input_path, database=database, fmt=fmt)
        if preview:
            report.show(truncate=False)
        refused = report.collect()
        if refused and source == "tables" and not tables.is_stored(spark, "reviews_table", database):
            raise RuntimeError(
                "the load was refused and no earlier stored tables exist to rank from: "
                + ", ".join(f"{r['table_name']}.{r['column_name']} {r['check']}={r['violations']}" for r in refused)
            )
    if "merge" in chosen:
        loading.upsert_review_delivery(
            spark, input_path, database=database, name=delivery, quarantine_path=f"{output_path.rstrip('/')}/quarantine", fmt=fmt
        )
    if "withdraw" in chosen:
        if not delivery:
            raise ValueError("name the delivery to withdraw")
        loading.withdraw_delivery(spark, delivery, database=database)
    if "groups" in chosen:
        state_dir = f"{checkpoint_dir.rstrip('/')}/groups" if checkpoint_dir else None
        sizes = groups.largest_friend_groups(spark, input_path, output_path=output_path, state_dir=state_dir, fmt=fmt)
        parts.append(sizes.select(F.lit("groups").alias("job"), F.col("component").alias("id"), "count"))
    if "harbingers" in chosen:
        ranking = harbingers.harbingers_of_closure(
            spark, input_path, output_path=output_path, source=source, database=database, fmt=fmt, preview=preview
        )
        parts.append(ranking.select(F.lit("harbingers").alias("job"), F.col("user_id").alias("id"), "count"))
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_batch(
    spark: SparkSession,
    input_path: str,
    *,
    output_path: str | None = None,
    checkpoint_dir: str | None = None,
    preview: bool = True,
) -> DataFrame:
    """Friend groups and the harbinger ranking from the raw files, in one session.

    The call goes through the same argument parsing as the command line.
    """
    output_path = output_path or storage.new_run_folder(spark, "batch")
    argv = ["groups", "harbingers", "-i", input_path, "-o", output_path]
    if checkpoint_dir:
        argv += ["-c", checkpoint_dir]
    args = parse_args(argv)
    return run_jobs(
        spark, args.input, jobs=args.jobs, output_path=args.output, checkpoint_dir=args.checkpoint,
        source=args.source, database=args.database, fmt=args.format, preview=preview,
    )


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="python -m revlens",
        description="Run business-review analytics jobs on Spark.",
    )
    parser.add_argument("jobs", nargs="*", choices=JOBS, help="jobs to run; none means no work")
    parser.add_argument("-i", "--input", required=True, help="folder holding the raw tables")
    parser.add_argument("-o", "--output", required=True, help="folder for the CSV result folders")
    parser.add_argument(
        "-c", "--checkpoint", default=None,
        help="folder for durable friend-group state (default: under spark.checkpoint.dir)",
    )
    parser.add_argument(
        "-s", "--source", choices=("files", "tables"), default="files",
        help="read the harbinger inputs from raw files or from the stored tables",
    )
    parser.add_argument("--database", default=DATABASE, help="database of the stored tables, in the session's warehouse")
    parser.add_argument(
        "--set-aside", action="store_true",
        help="load the rows that a keyed table can hold and set the rest aside, instead of refusing the load",
    )
    parser.add_argument("--delivery", help="name of the delivery to merge or to withdraw")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json"), help="raw file format")
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("revlens").getOrCreate()
    try:
        run_jobs(
            spark, args.input, jobs=args.jobs, output_path=args.output, checkpoint_dir=args.checkpoint,
            source=args.source, database=args.database, fmt=args.format, set_aside=args.set_aside, delivery=args.delivery,
        )
    finally:
        spark.stop()

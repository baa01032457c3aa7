"""Keyed stored tables: Parquet in hash buckets, changed by one bucket at a time.

A stored table is an external Parquet table, bucketed and sorted on its key, with a partition
for each bucket. A change writes new files for the buckets in which a row really changes, and
leaves the others where they are. Live files are never overwritten, so a failed or refused
write changes nothing. Earlier files are left in place for the table's owner to expire.

What a table consists of is recorded next to the data: each commit adds a numbered file to
the ``versions`` folder of the database, which says in which folder each bucket of each table
lies. A number can be taken once. A job that finds its number taken starts again from the newest
version, so jobs of several sessions can change a table at the same time and none is lost.
Every read compares the session's catalog with the newest record and registers the tables again
when they have moved on.

A change keeps, for each key that it names, the row before and after. That is enough to take one
delivery back out of the table later, whatever was merged before and after it.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import storage

#: The partition column. It is no part of a table's rows.
BUCKET = "bucket"
#: A change is given up after meeting so many others.
ATTEMPTS = 50


class StoredKeysError(ValueError):
    """Rows to insert have keys that the table already holds."""


def qualified(table: str, database: str | None = None) -> str:
    return f"`{database}`.`{table}`" if database else f"`{table}`"


def create_database(spark: SparkSession, database: str, location: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    return database


def database_location(spark: SparkSession, database: str | None) -> str:
    """The folder of a database; one that this session doesn't know yet lies in its warehouse."""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    db = database or spark.catalog.currentDatabase()
    info = {r["info_name"]: r["info_value"] for r in spark.sql(f"DESCRIBE DATABASE `{db}`").collect()}
    return info["Location"].rstrip("/")


def table_exists(spark: SparkSession, table: str, database: str | None = None) -> bool:
    return spark.catalog.tableExists(f"{database}.{table}" if database else table)


def is_stored(spark: SparkSession, table: str, database: str | None = None) -> bool:
    """Whether any session has written ``table``."""
    return table in _versions(spark, database)[1]


@dataclass(frozen=True)
class Change:
    """A delivery merged since the table was last written whole, and where its rows are kept."""

    name: str
    folder: str
    withdrawn: bool = False


@dataclass(frozen=True)
class Version:
    """What a table consists of: a folder for each bucket, or none for an empty bucket."""

    table: str
    key: str
    columns: str
    folders: tuple[str | None, ...]
    changes: tuple[Change, ...] = ()
    token: str = ""

    def rows(self, spark: SparkSession, buckets: list[int] | None = None) -> DataFrame:
        """The rows of this version, whatever is committed meanwhile."""
        wanted = range(len(self.folders)) if buckets is None else buckets
        folders = [self.folders[b] for b in wanted if self.folders[b]]
        return spark.read.schema(self.columns).parquet(*folders) if folders else spark.createDataFrame([], self.columns)


def _versions(spark: SparkSession, database: str | None) -> tuple[int, dict[str, Version]]:
    """The number of the newest record and the tables in it."""
    folder = f"{database_location(spark, database)}/versions"
    names = [n for n in storage.list_files(spark, folder) if n.endswith(".json")]
    if not names:
        return 0, {}
    found = json.loads(storage.read_text(spark, f"{folder}/{max(names)}"))
    versions = [
        Version(**v | {"folders": tuple(v["folders"]), "changes": tuple(Change(**c) for c in v["changes"])}) for v in found
    ]
    return int(max(names).partition(".")[0]), {v.table: v for v in versions}


def _commit(spark: SparkSession, database: str | None, number: int, versions: dict[str, Version]) -> bool:
    """Record ``versions`` under ``number``; False if another job has taken it."""
    target = f"{database_location(spark, database)}/versions/{number:09d}.json"
    return storage.write_once(spark, target, json.dumps([asdict(v) for v in versions.values()]))


def _bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.hash(key), F.lit(buckets))


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def register_tables(spark: SparkSession, database: str | None) -> None:
    """Make the newest versions of all recorded tables known to this session's catalog."""
    for v in _versions(spark, database)[1].values():
        name = qualified(v.table, database)
        if table_exists(spark, v.table, database):
            if _properties(spark, name).get("version") == v.token:
                continue
            spark.sql(f"DROP TABLE {name}")  # the table is external: its files stay
        spark.sql(
            f"CREATE TABLE {name} ({v.columns}, `{BUCKET}` INT) USING parquet PARTITIONED BY (`{BUCKET}`) "
            f"CLUSTERED BY (`{v.key}`) SORTED BY (`{v.key}`) INTO {len(v.folders)} BUCKETS "
            f"LOCATION '{database_location(spark, database)}/{v.table}' TBLPROPERTIES ('version' = '{v.token}')"
        )
        parts = " ".join(f"PARTITION (`{BUCKET}` = {b}) LOCATION '{f}'" for b, f in enumerate(v.folders) if f)
        if parts:
            spark.sql(f"ALTER TABLE {name} ADD {parts}")


def read_table(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """The newest version of ``table``, whichever session wrote it."""
    register_tables(spark, database)
    return spark.table(qualified(table, database)).drop(BUCKET)


def _write_partitions(spark: SparkSession, buckets: int, files_per_bucket: int | None) -> int:
    # A multiple of the bucket count: hash partition p then holds only keys of bucket
    # p mod buckets, so every write task produces exactly one file, and the write still
    # spreads over many tasks on a large table.
    if files_per_bucket is None:
        shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
        files_per_bucket = max(1, math.ceil(shuffle / buckets))
    return buckets * files_per_bucket


def write_version(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    key: str,
    *,
    database: str | None = None,
    buckets: int = 3,
    files_per_bucket: int | None = None,
) -> Version:
    """Write ``df`` as a version of ``table``, bucketed and sorted on ``key``.

    Readers keep seeing the current version until ``switch_to`` is called.
    """
    token = uuid.uuid4().hex[:12]
    folder = f"{database_location(spark, database)}/{table}/v-{token}"
    staging = qualified(f"{table}__incoming_{token}", database)
    (
        df.repartition(_write_partitions(spark, buckets, files_per_bucket), key)
        .withColumn(BUCKET, _bucket_of(key, buckets))
        .write.format("parquet")
        .partitionBy(BUCKET)
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", folder)
        .saveAsTable(staging)
    )
    spark.sql(f"DROP TABLE {staging}")  # the table is external: its files stay
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    written = set(storage.list_subfolders(spark, folder))
    folders = tuple(f"{folder}/{BUCKET}={b}" if f"{BUCKET}={b}" in written else None for b in range(buckets))
    return Version(table, key, columns, folders, token=token)


def switch_to(spark: SparkSession, versions: list[Version], database: str | None = None) -> None:
    """Make ``versions`` the current ones of their tables, all with one record."""
    for _ in range(ATTEMPTS):
        number, current = _versions(spark, database)
        if _commit(spark, database, number + 1, current | {v.table: v for v in versions}):
            return register_tables(spark, database)
    raise RuntimeError(f"other jobs keep changing {[v.table for v in versions]}")


def replace_keyed_table(
    spark: SparkSession, df: DataFrame, table: str, key: str, *, database: str | None = None, buckets: int = 3
) -> None:
    """Replace ``table`` in full with ``df``."""
    switch_to(spark, [write_version(spark, df, table, key, database=database, buckets=buckets)], database)


def _change(
    spark: SparkSession, table: str, database: str | None, make: Callable[[Version], Version | None]
) -> None:
    """Commit what ``make`` makes of the newest version, again if another job was faster."""
    number, current = _versions(spark, database)
    if table not in current:
        raise ValueError(f"there is no stored table {table}")
    for _ in range(ATTEMPTS):
        began = current[table]
        made = make(began)
        while made and current[table] == began:  # commits of other tables don't matter
            if _commit(spark, database, number + 1, current | {table: made}):
                return register_tables(spark, database)
            number, current = _versions(spark, database)
        if not made:
            return None
    raise RuntimeError(f"other jobs keep changing {table}")


def _with_rows(spark: SparkSession, version: Version, targets: DataFrame, database: str | None, kept_in: str) -> Version:
    """``version`` with the rows that ``targets`` (key, after) names; a null ``after`` is no row.

    Rows before and after are written to ``kept_in``. Only buckets in which they differ are
    written anew.
    """
    key, buckets = version.key, len(version.folders)
    names = spark.createDataFrame([], version.columns).columns
    bucket = _bucket_of(key, buckets)
    named = [r[0] for r in targets.select(bucket).distinct().collect()]  # a row per bucket at most
    stored = version.rows(spark, named).select(key, F.struct(*names).alias("before"))
    targets.join(stored, key, "left").select(key, "before", "after").write.parquet(kept_in)
    compared = spark.read.parquet(kept_in)
    differing = compared.where(~F.col("before").eqNullSafe(F.col("after")))
    touched = sorted(r[0] for r in differing.select(bucket).distinct().collect())
    if not touched:
        return version
    rows = version.rows(spark, touched).join(differing.select(key), key, "left_anti").select(*names)
    rows = rows.unionByName(differing.where(F.col("after").isNotNull()).select("after.*"))
    written = write_version(spark, rows, version.table, key, database=database, buckets=buckets)
    folders = tuple(written.folders[b] if b in touched else f for b, f in enumerate(version.folders))
    return replace(version, folders=folders, token=written.token)


def change_rows(
    spark: SparkSession,
    targets: DataFrame,
    table: str,
    *,
    database: str | None = None,
    name: str | None = None,
    only_new: bool = False,
) -> None:
    """Set the rows of some keys and leave all others as they are.

    ``targets`` has each key once, with ``after``: a struct of the table's columns in their
    order, or null to delete the key's row. ``name`` is what ``withdraw_change`` knows the
    change by. With ``only_new``, raises StoredKeysError if a key is already stored.
    """

    def make(version: Version) -> Version:
        kept_in = f"{database_location(spark, database)}/{table}/changes/{uuid.uuid4().hex[:12]}"
        made = _with_rows(spark, version, targets, database, kept_in)
        if only_new and not spark.read.parquet(kept_in).where("before IS NOT NULL").isEmpty():
            raise StoredKeysError(f"{table} already holds some of the keys to insert")
        return replace(made, changes=(*version.changes, Change(name or uuid.uuid4().hex, kept_in)))

    _change(spark, table, database, make)


def withdraw_change(spark: SparkSession, name: str, table: str, *, database: str | None = None) -> None:
    """Leave ``table`` as if the change ``name`` had never been made, but all others had.

    Each of its keys gets the row of the latest remaining change that names the key, or else the
    row from before all changes. Withdrawing it once more changes nothing. A change can be
    withdrawn until its table is next written whole; raises ValueError for a name that isn't known.
    """

    def make(version: Version) -> Version | None:
        if name not in {c.name for c in version.changes}:
            raise ValueError(f"no change {name!r} since {table} was last written whole")
        if all(c.withdrawn for c in version.changes if c.name == name):
            return None
        changes = [replace(c, withdrawn=c.withdrawn or c.name == name) for c in version.changes]
        told = spark.createDataFrame(
            [(c.folder.rsplit("/", 1)[1], n, not c.withdrawn, c.name == name) for n, c in enumerate(changes)],
            "change string, number int, stays boolean, goes boolean",
        )
        folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
        rows = spark.read.parquet(*[c.folder for c in changes]).withColumn("change", folder)
        history = rows.join(F.broadcast(told), "change").groupBy(version.key).agg(  # a row per delivery
            F.max("goes").alias("goes"),
            F.max("stays").alias("named"),
            F.max_by("after", F.when(F.col("stays"), F.col("number"))).alias("latest"),
            F.min_by("before", "number").alias("original"),
        )
        restored = F.when(F.col("named"), F.col("latest")).otherwise(F.col("original"))
        targets = history.where("goes").select(version.key, restored.alias("after"))
        work = f"{database_location(spark, database)}/{table}/withdrawals/{uuid.uuid4().hex[:12]}"
        return replace(_with_rows(spark, version, targets, database, work), changes=tuple(changes))

    _change(spark, table, database, make)


def as_targets(rows: DataFrame, key: str) -> DataFrame:
    """Rows to store, as ``change_rows`` takes them."""
    return rows.select(key, F.struct(*rows.columns).alias("after"))


def insert_by_name(spark: SparkSession, df: DataFrame, table: str, database: str | None = None, *, name: str | None = None) -> None:
    """Append ``df`` to ``table``, matching columns by name and casting to the table types.

    Its keys must differ from each other; raises StoredKeysError if one is already stored.
    """
    target = read_table(spark, table, database).schema
    missing = [f.name for f in target.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"rows for {table} lack columns {missing}")
    aligned = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    key = _versions(spark, database)[1][table].key
    change_rows(spark, as_targets(aligned, key), table, database=database, name=name, only_new=True)

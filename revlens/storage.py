"""Shared-storage helpers: where jobs keep their state, and small file-system checks.

Everything here works on any Hadoop-compatible file system (HDFS, object stores,
a local folder in tests), because jobs running on a cluster must keep state in a
folder that every executor and a restarted driver can see.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def shared_state_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs that need durable scratch space (per-round graph state, stream checkpoints,
    result folders when the caller names none) put it under this folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set: jobs keep their durable state there; "
            "set it to a folder on storage shared by the whole cluster"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{shared_state_root(spark)}/revlens/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint()`` at the shared folder if the context has none yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_state_root(spark)}/rdd")


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def kept_frame(spark: SparkSession, parent: str, name: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The frame kept under ``parent`` as ``name``, made and written first when it is not there.

    Each attempt writes its own folder, so one that was stopped half-way is never read,
    overwritten or removed.
    """
    for found in list_subfolders(spark, parent):
        if found.startswith(f"{name}.") and is_committed(spark, f"{parent}/{found}"):
            return spark.read.parquet(f"{parent}/{found}")
    folder = f"{parent}/{name}.{uuid.uuid4().hex[:8]}"
    make().write.parquet(folder)
    return spark.read.parquet(folder)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the direct subfolders of ``folder`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()
    )


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files directly in ``folder`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath) if status.isFile())


def read_text(spark: SparkSession, path: str) -> str:
    """The contents of a small text file."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_once(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file whole, or return False if ``path`` exists.

    Of several jobs that write the same path at once, one succeeds. That needs a file system
    whose rename refuses to overwrite, as HDFS does.
    """
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs, target = _fs_and_path(spark, path)
    own = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex[:8]}.tmp")
    stream = fs.create(own, True)
    stream.write(text.encode())
    stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.makeQualified(target).toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    try:
        context.rename(fs.makeQualified(own), fs.makeQualified(target), gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
        return True
    except Py4JJavaError as error:
        if not error.java_exception.getClass().getName().endswith("FileAlreadyExistsException"):
            raise
        fs.delete(own, False)
        return False


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)

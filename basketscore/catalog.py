"""Named tables of a warehouse folder and the scratch location of a session."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: The tables the jobs read, each stored as ``<root>/<name>.parquet``.
TABLES = (
    "txn_log",
    "feed_fetches",
    "txn_archive",
    "rfm_table",
    "read_positions",
    "orders",
    "lineitem",
    "part",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, spread: bool = True) -> DataFrame:
    """Read the Parquet table ``name`` of the warehouse folder ``root``.

    The log is spread over the session's parallelism when stored in few splits, since
    parsing its JSON is costly; ``spread=False`` reads it as stored, for jobs that do not
    parse it or that shuffle the raw records first anyway.
    """
    if name == "txn_log":
        from basketscore.sources.log import read_log

        return read_log(spark, table_path(root, name), min_partitions=None if spread else 1)
    return spark.read.parquet(table_path(root, name))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state write below it. A cluster must set it, for
    all executors to reach; a session on one machine that names none gets a temporary one.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    if not spark.sparkContext.master.startswith("local["):
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints and job state")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="basketscore-"))
    return spark.sparkContext.getCheckpointDir()


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps see the same rows however often they read them, also when the source has
    changed or an executor was lost. The folder is left to the housekeeping of the checkpoint folder.
    """
    path = os.path.join(checkpoint_dir(df.sparkSession), f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path object.

    Raises when the file system can't be opened, so that a table that can't be seen never
    passes for one that does not exist yet.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object stores)."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob pattern, in order."""
    fs, hpattern = _file_system(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(hpattern) or [])


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; a path that does not exist yet counts as one."""
    fs, hpath = _file_system(spark, path)
    return not fs.exists(hpath) or fs.getFileStatus(hpath).isDirectory()

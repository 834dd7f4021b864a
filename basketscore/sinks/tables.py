"""Appending derived tables: line items, quarantined records, archive triples and
consumer-position commits."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketscore.catalog import path_exists
from basketscore.operators.archive import ARCHIVE_COLUMNS, new_transactions
from basketscore.operators.audit import log_quarantine
from basketscore.operators.positions import OffsetRange, range_commits
from basketscore.operators.transactions import line_items


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def write_line_items(records: DataFrame, path: str) -> None:
    """Write the line items of ``records`` as a Parquet table (one commit per call)."""
    line_items(records).write.mode("append").parquet(path)


def write_quarantine(records: DataFrame, path: str) -> DataFrame:
    """Append the records that yield no line, with their reason, to ``path``."""
    rows = log_quarantine(records)
    rows.write.mode("append").parquet(path)
    return rows


def append_archive(spark: SparkSession, records: DataFrame, path: str, run_id: str | None = None) -> DataFrame:
    """Append the transactions of ``records`` not archived at ``path`` yet and return
    them. Running it again on the same records appends nothing.

    Each append is committed under its own ``run=<run_id>`` folder, so the rows of one
    append can be read back after the write has changed the archive.
    """
    run_id = run_id or uuid.uuid4().hex
    archive = _read_or_none(spark, path)
    if archive is None:
        archive = spark.createDataFrame([], "product string, customer_id string, purchase_date string")
    fresh = new_transactions(records, archive.select(*ARCHIVE_COLUMNS))
    fresh.withColumn("run", F.lit(run_id)).write.mode("append").partitionBy("run").parquet(path)
    return spark.read.parquet(path).where(F.col("run") == F.lit(run_id)).select(*ARCHIVE_COLUMNS)


def commit_positions(
    spark: SparkSession, ranges: list[OffsetRange], path: str, group_id: str, committed_at: dt.datetime | None = None
) -> None:
    """Append the group's new positions after it has processed ``ranges``: their ends."""
    committed_at = committed_at or dt.datetime.now(dt.timezone.utc)
    range_commits(spark, ranges, group_id, committed_at).coalesce(1).write.mode("append").parquet(path)

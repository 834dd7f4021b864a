"""The current version of every transaction, kept while the topic is read as a stream.

Records with the same key in a topic partition are versions of one transaction. The latest
readable one counts: a correction replaces, a record without a value cancels, a re-sent record
changes nothing, and a damaged one is passed over. The latest version is a streaming
aggregate by offset, so neither the order of arrival nor the batches matter, and Spark's
checkpoint keeps it exact over restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketscore.operators.transactions import keep_where, parse_transactions, record_sums

_VERSION = ("offset", "timestamp", "cancelled", "customer_id", "purchase_date", "lines", "sales")


def update_current_transactions(stream: DataFrame, checkpoint: str) -> None:
    """Add everything available on ``stream`` to the current transactions, then stop."""
    cancelled = F.col("value").isNull()
    read = parse_transactions(stream).select("*", cancelled.alias("cancelled"), (cancelled | F.col("is_object")).alias("_readable"))
    readable = keep_where(read, "_readable").select("key", "value", "partition", "offset", "timestamp", "cancelled")
    versions = record_sums(readable, keep=("partition", "key", "offset", "timestamp", "cancelled"))
    latest = versions.groupBy("partition", "key").agg(F.max(F.struct(*_VERSION)).alias("version"))
    writer = latest.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def current_transactions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """One row per transaction that is not cancelled, after the last finished batch.

    Columns: ``partition``, ``key`` (text), ``offset`` and ``timestamp`` of the current version, ``customer_id``, ``purchase_date`` (NULL
    if invalid), ``lines`` and ``total_price`` (NULL if no line has an amount).
    """
    stored = spark.read.format("statestore").load(checkpoint).select("key.*", F.col("value.max").alias("version"))
    return stored.where(~F.col("version.cancelled")).select(
        "partition",
        F.col("key").cast("string").alias("key"),
        *(F.col(f"version.{name}").alias(name) for name in _VERSION if name not in ("cancelled", "sales")),
        F.col("version.sales").alias("total_price"),
    )

"""Checks over the transaction log: re-sent records and records that give no line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketscore.operators.transactions import keep_where, parse_items, parse_transactions


def log_resends(records: DataFrame) -> DataFrame:
    """Records published more than once with identical key and value bytes.

    One row per such group: ``key`` and ``value`` as text, ``copies``, ``first_seen``
    and ``last_seen``. Two NULL values count as equal. Grouping aggregates partially,
    so each distinct record crosses the shuffle once per input partition.
    """
    groups = records.groupBy("key", "value").agg(
        F.count("*").alias("copies"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return groups.where(F.col("copies") > 1).select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "copies",
        "first_seen",
        "last_seen",
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """The log with records of identical key and value bytes counted once."""
    return records.dropDuplicates(["key", "value"])


def log_quarantine(records: DataFrame) -> DataFrame:
    """Records that yield no line item, with the reason.

    ``null_value`` for a NULL value, ``not_object`` when the value is not a JSON object
    (broken, cut off, empty, a bare scalar or array), ``no_items`` for an object whose
    product gives no items. Records with lines are not listed, even with a NULL
    customer, date or amount.
    """
    tx = parse_items(parse_transactions(records))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("is_object"), F.lit("not_object"))
        .when(F.coalesce(F.size("items"), F.lit(-1)) <= 0, F.lit("no_items"))
    )
    flagged = tx.select("partition", "offset", F.col("key").cast("string").alias("key"), reason.alias("reason"))
    return keep_where(flagged.withColumn("_flag", F.col("reason").isNotNull()), "_flag").drop("_flag")

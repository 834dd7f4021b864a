"""Data-quality views of the log that scoring deliberately does not correct.

Scoring keeps customer ids as exact text and scores a late record with whichever batch
holds it. These views show how much that matters: how late purchases arrive, and
which ids differ only in formatting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketscore.functions.dates import parse_purchase_date, utc_date
from basketscore.operators.transactions import keep_where, parse_transactions

#: Lag buckets in days from purchase to arrival (arrival day minus purchase day).
LAG_BUCKETS = (
    ("future", None, -1),
    ("same_day", 0, 0),
    ("1-3_days", 1, 3),
    ("4-30_days", 4, 30),
    ("31-365_days", 31, 365),
    ("over_a_year", 366, None),
)


def arrival_lag(records: DataFrame) -> DataFrame:
    """Records per lag bucket: the UTC day a record arrived minus its purchase day.

    Records whose value is not an object or whose date is missing or invalid fall in
    ``no_date``. Columns: ``lag``, ``records``, ``min_days``, ``max_days``.
    """
    tx = parse_transactions(records)
    lag = F.datediff(utc_date(F.col("timestamp")), parse_purchase_date(F.col("purchase_date")))
    bucket = F.lit("no_date")
    for name, lo, hi in reversed(LAG_BUCKETS):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("lag_days") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("lag_days") <= F.lit(hi))
        bucket = F.when(F.col("lag_days").isNotNull() & cond, F.lit(name)).otherwise(bucket)
    lagged = tx.select(lag.alias("lag_days")).withColumn("lag", bucket)
    return lagged.groupBy("lag").agg(
        F.count("*").alias("records"),
        F.min("lag_days").alias("min_days"),
        F.max("lag_days").alias("max_days"),
    )


def normalized_customer(customer: F.Column) -> F.Column:
    """An id with surrounding spaces and leading zeros removed (``" 0123"`` -> ``"123"``);
    ids that are not digits after trimming are only trimmed."""
    trimmed = F.trim(customer)
    digits = F.regexp_replace(trimmed, r"^0+(?=[0-9])", "")
    return F.when(trimmed.rlike(r"^[0-9]+$"), digits).otherwise(trimmed)


def customer_id_variants(records: DataFrame) -> DataFrame:
    """Customer ids written in more than one way.

    One row per normalized id with at least two distinct raw spellings: ``customer``,
    ``variants`` (the sorted distinct spellings; few per id, and the set merges
    partially, so a very active customer does not gather its records in one task) and
    ``records`` (records using any spelling).
    """
    tx = parse_transactions(records).select("customer_id")
    named = keep_where(tx.withColumn("_named", F.col("customer_id").isNotNull()), "_named")
    grouped = named.groupBy(normalized_customer(F.col("customer_id")).alias("customer")).agg(
        F.array_sort(F.collect_set("customer_id")).alias("variants"),
        F.count("*").alias("records"),
    )
    return grouped.where(F.size("variants") > 1)

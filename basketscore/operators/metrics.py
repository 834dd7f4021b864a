"""Per-customer recency, frequency and monetary metrics.

All metrics of a customer come from one ``groupBy``: Spark aggregates partially before
the shuffle, so a customer holding a large share of all lines sends one partial row per
input partition rather than all its lines to a single task.

Lines with a NULL ``customer_id`` form one NULL group. It has frequency 0 (lines are
counted by ``count(customer_id)``) and still takes part in the cut points.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketscore.functions.dates import DEFAULT_AS_OF, days_since
from basketscore.functions.money import SALES_TYPE, unrounded_total


def customer_metrics(lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per customer (within each ``by`` group).

    Columns: ``by``, ``customer_id``, ``purchase_date`` (latest valid date), ``days``
    (to ``as_of``), ``frequency`` (line count), ``total`` (exact ``decimal`` sum of line
    amounts, NULL if none) and ``total_price`` (``total`` as a double).
    """
    grouped = lines.groupBy(*by, "customer_id").agg(
        F.max("purchase_date").alias("purchase_date"),
        F.count("customer_id").alias("frequency"),
        F.sum("amount").alias("total"),
    )
    return grouped.select(
        *by,
        "customer_id",
        "purchase_date",
        days_since(F.col("purchase_date"), as_of).alias("days"),
        "frequency",
        "total",
        F.col("total").cast("double").alias("total_price"),
    )


def metrics_of_sums(sums: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The metrics of :func:`customer_metrics` from rows that each stand for several ``lines`` of a
    customer, with their latest ``purchase_date`` and their ``sales``."""
    counted = F.when(F.col("customer_id").isNotNull(), F.col("lines")).otherwise(0)
    grouped = sums.groupBy("customer_id").agg(
        F.max("purchase_date").alias("purchase_date"),
        F.sum(counted).alias("frequency"),
        F.sum("sales").cast(SALES_TYPE).alias("total"),
    )
    return grouped.select(
        "*", days_since(F.col("purchase_date"), as_of).alias("days"), F.col("total").cast("double").alias("total_price")
    )


def last_purchase(lines: DataFrame) -> DataFrame:
    """Latest valid purchase date per customer."""
    return lines.groupBy("customer_id").agg(F.max("purchase_date").alias("purchase_date"))


def line_frequency(lines: DataFrame, counted: str = "customer_id") -> DataFrame:
    """Number of lines per customer whose ``counted`` column is not NULL.

    With the default this counts purchased lines (not orders or units), and 0 for the
    NULL-customer group.
    """
    return lines.groupBy("customer_id").agg(F.count(counted).alias("frequency"))


def monetary_total(lines: DataFrame) -> DataFrame:
    """Exact sum of the cent-rounded line amounts per customer, as a double."""
    return lines.groupBy("customer_id").agg(F.sum("amount").cast("double").alias("total_price"))


def monetary_unrounded(lines: DataFrame) -> DataFrame:
    """Exact sum of the unrounded ``quantity * price`` products per customer, as a double."""
    return lines.groupBy("customer_id").agg(unrounded_total(F.col("quantity"), F.col("price")).alias("total_price"))

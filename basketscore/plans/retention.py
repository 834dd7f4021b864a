"""Whether customers stay: buyers and sales by month since the first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketscore.functions.money import SALES_TYPE
from basketscore.operators.transactions import keep_where, record_sales


def cohort_retention(records: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month still buy in later months.

    Columns: ``cohort_month``, ``months_after`` (0 for the first month), ``cohort_size``, ``customers`` who bought in that
    month, ``share`` (of the cohort) and ``sales`` (NULL if no line has an amount). Lines without a customer or a
    valid date are left out; months without buyers have no row.

    Records shrink to one row per customer and month first, so the window over a customer
    is as long as their months, however much they buy.
    """
    sold = record_sales(records).withColumn("_known", F.col("customer_id").isNotNull() & F.col("purchase_date").isNotNull())
    months = keep_where(sold, "_known").groupBy("customer_id", F.trunc("purchase_date", "month").alias("month")).agg(F.sum("sales").alias("sales"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    after = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = months.withColumn("cohort_month", first).groupBy("cohort_month", after.alias("months_after")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("sales").cast(SALES_TYPE).alias("sales")
    )
    size = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_after", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("share"), "sales"
    )

"""Transactions from relational order tables: ``orders``, ``lineitem`` and ``part``.

Each order is a transaction; its items are its line rows priced from their part. The
line side is aggregated per order before it meets ``orders``, so the join on the order
key shuffles one row per order rather than one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketscore.functions.money import line_amount


def priced_lines(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Line rows whose part exists, with name, price and whole-number quantity.
    Repeated line rows are kept; Spark picks the join strategy from the sizes."""
    parts = part.select("p_partkey", F.col("p_name").alias("name"), F.col("p_retailprice").alias("price"))
    lines = lineitem.select("l_orderkey", "l_partkey", F.col("l_quantity").alias("raw_quantity"))
    return lines.join(parts, lines["l_partkey"] == parts["p_partkey"]).select(
        "l_orderkey",
        "name",
        F.col("price").cast("double").alias("price"),
        F.col("raw_quantity").try_cast("int").alias("quantity"),
        F.col("raw_quantity").cast("double").alias("raw_quantity"),
    )


def orders_to_records(orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """One keyed JSON record per order: key ``o_orderkey`` as text; value an object with
    ``customer_id`` (text), ``purchase_date`` (``MM/dd/yyyy``) and ``product`` (its priced
    lines; ``[]`` for an order without lines)."""
    items = priced_lines(lineitem, part).groupBy("l_orderkey").agg(
        F.collect_list(F.struct("name", "price", "quantity")).alias("product")
    )
    joined = orders.join(items, orders["o_orderkey"] == items["l_orderkey"], "left")
    value = F.struct(
        F.col("o_custkey").cast("string").alias("customer_id"),
        F.date_format(F.col("o_orderdate"), "MM/dd/yyyy").alias("purchase_date"),
        F.coalesce(F.col("product"), F.array().cast("array<struct<name:string,price:double,quantity:int>>")).alias(
            "product"
        ),
    )
    return joined.select(
        F.col("o_orderkey").cast("string").alias("key"),
        F.to_json(value, {"ignoreNullFields": "false"}).alias("value"),
    )


def order_lines(orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Line items of the orders: ``customer_id``, ``purchase_date``, ``amount``.

    Lines are first reduced to one row per order (latest date is the order's own, so
    only the count and the exact amount sum are needed), then joined to ``orders``.
    The result has one row per order with ``lines`` and ``amount`` totals.
    """
    priced = priced_lines(lineitem, part).select(
        "l_orderkey", line_amount(F.col("raw_quantity"), F.col("price")).alias("amount")
    )
    per_order = priced.groupBy("l_orderkey").agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
    heads = orders.select(
        "o_orderkey",
        F.col("o_custkey").cast("string").alias("customer_id"),
        F.col("o_orderdate").cast("date").alias("purchase_date"),
    )
    return heads.join(per_order, heads["o_orderkey"] == per_order["l_orderkey"]).select(
        "customer_id", "purchase_date", "lines", "amount"
    )


def order_metrics(orders: DataFrame, lineitem: DataFrame, part: DataFrame, as_of) -> DataFrame:
    """Per-customer metrics of the order tables, shaped as ``customer_metrics``."""
    from basketscore.functions.dates import days_since

    per_order = order_lines(orders, lineitem, part)
    grouped = per_order.groupBy("customer_id").agg(
        F.max("purchase_date").alias("purchase_date"),
        F.sum(F.when(F.col("customer_id").isNotNull(), F.col("lines")).otherwise(F.lit(0))).cast("long").alias("frequency"),
        F.sum("amount").alias("total"),
    )
    return grouped.select(
        "customer_id",
        "purchase_date",
        days_since(F.col("purchase_date"), as_of).alias("days"),
        "frequency",
        "total",
        F.col("total").cast("double").alias("total_price"),
    )

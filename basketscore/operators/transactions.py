"""From log records to parsed transactions and line items.

Every operator here is a narrow transformation: no shuffle, one pass over the records,
all expressions JVM-side. Parsing happens in two projections so the JSON of each value
is read once even though several fields are taken from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketscore.functions.dates import DEFAULT_DATE_PATTERN, parse_purchase_date
from basketscore.functions.json import as_written, ids_as_written, is_whole_object, parse_items as items_of, parse_record, variant_string
from basketscore.functions.money import SALES_TYPE, line_amount

_REC = "_rec"


def keep_where(df: DataFrame, flag: str) -> DataFrame:
    """Rows of ``df`` whose boolean column ``flag`` is true.

    A plain filter on a column computed from parsed JSON would be pushed below the
    projection that computes it, with the JSON parse inlined into the filter, so every
    value would be parsed twice (and possibly before a repartition spreads the work).
    Filtering the output of an outer generator keeps the flag computed once, where it
    is defined.
    """
    marked = df.select("*", F.explode_outer(F.when(F.col(flag), F.array(F.lit(True)))).alias("_keep"))
    return marked.where(F.col("_keep")).drop("_keep")


def parse_transactions(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``is_object``, ``customer_id``, ``purchase_date`` (raw text) and ``product``
    (raw JSON text) parsed from each record's value.

    The value may be binary (as a topic delivers it) or text. A NULL value, broken JSON
    or any text that is not one whole JSON object gives NULL for all three fields.
    """
    value = F.col(value_col).cast("string")
    staged = records.withColumn(_REC, parse_record(value))
    obj, rec = is_whole_object(F.col(_REC), value), F.get(_REC, F.lit(0))
    customer = as_written(rec["customer_id"], ids_as_written(value, "customer_id"))
    return staged.select(
        *[c for c in records.columns if c not in ("is_object", "customer_id", "purchase_date", "product")],
        obj.alias("is_object"),
        F.when(obj, customer).alias("customer_id"),
        F.when(obj, variant_string(rec["purchase_date"])).alias("purchase_date"),
        F.when(obj, rec["product"]).alias("product"),
    )


def parse_items(transactions: DataFrame, product_col: str = "product") -> DataFrame:
    """Add ``items``: the product text read as a typed list of items."""
    return transactions.withColumn("items", items_of(F.col(product_col)))


def explode_items(transactions: DataFrame, keep: list[str]) -> DataFrame:
    """One row per item with its 0-based ``item_index``; NULL and empty lists give no
    rows, a NULL element gives a row with NULL item fields.

    ``posexplode_outer`` followed by a filter on the position keeps Spark from inferring
    a ``size(items) > 0`` filter below the generator, which would inline and repeat the
    JSON parse of every record.
    """
    exploded = transactions.select(*keep, F.posexplode_outer("items").alias("item_index", "item"))
    return exploded.where(F.col("item_index").isNotNull()).select(
        *keep,
        "item_index",
        F.col("item.name").alias("name"),
        F.col("item.price").alias("price"),
        F.col("item.quantity").alias("quantity"),
    )


def line_items(
    records: DataFrame,
    keep: tuple[str, ...] = ("partition", "offset"),
    date_pattern: str = DEFAULT_DATE_PATTERN,
) -> DataFrame:
    """Flatten records to one row per purchased item.

    Columns: ``keep``, ``item_index``, ``customer_id``, ``purchase_date`` (a date),
    ``name``, ``price``, ``quantity``, ``amount`` (cents, ``decimal(18,2)``).
    """
    tx = parse_transactions(records)
    # Dates are parsed once per record, before the items multiply the rows.
    tx = tx.select(
        *keep,
        "customer_id",
        parse_purchase_date(F.col("purchase_date"), date_pattern).alias("purchase_date"),
        items_of(F.col("product")).alias("items"),
    )
    lines = explode_items(tx, list(keep) + ["customer_id", "purchase_date"])
    return lines.select(
        *keep,
        "item_index",
        "customer_id",
        "purchase_date",
        "name",
        "price",
        "quantity",
        line_amount(F.col("quantity"), F.col("price")).alias("amount"),
    )


def record_sums(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep``, ``purchase_date``, ``customer_id``, ``lines`` and ``sales`` of each record.

    ``lines`` is the number of items, 0 if none; ``sales`` is the sum of their amounts, NULL if none has one.
    """
    tx = parse_transactions(records).select(
        *keep, parse_purchase_date(F.col("purchase_date")).alias("purchase_date"), "customer_id", items_of(F.col("product")).alias("items")
    )
    amounts = F.filter(F.transform("items", lambda x: line_amount(x["quantity"], x["price"])), lambda amount: amount.isNotNull())
    total = F.aggregate("amounts", F.lit(0).cast(SALES_TYPE), lambda a, b: (a + b).cast(SALES_TYPE))
    lines = F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("long")
    sums = tx.select(*keep, "purchase_date", "customer_id", lines.alias("lines"), amounts.alias("amounts"))
    return sums.select(*keep, "purchase_date", "customer_id", "lines", F.when(F.size("amounts") > 0, total).alias("sales"))


def record_sales(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The :func:`record_sums` of records that have a line. For totals per customer or day, such a
    row stands for all lines of its record."""
    return keep_where(record_sums(records, keep).withColumn("_sold", F.col("lines") > 0), "_sold")


def with_row_id(transactions: DataFrame) -> DataFrame:
    """Add ``row_id``: a unique 64-bit id per row, unrelated to the feed's own id.

    Ids are unique but neither consecutive nor stable between runs; generating them
    needs no shuffle.
    """
    return transactions.withColumn("row_id", F.monotonically_increasing_id())


def split_by_time(records: DataFrame, instant: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Records before ``instant`` (UTC) and the rest."""
    from basketscore.functions.dates import before_instant

    early = before_instant(F.col("timestamp"), instant)
    return records.where(early), records.where(~early)

"""Archive of parsed transactions as three text columns.

The three columns together are the key of the archive: the item list as canonical
compact JSON, the customer and the raw purchase date, with ``None`` written for a
missing customer or date. Only triples not archived yet are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketscore.functions.json import items_json, parse_items
from basketscore.operators.transactions import keep_where, parse_items as with_items, parse_transactions

ARCHIVE_COLUMNS = ["product", "customer_id", "purchase_date"]
MISSING = "None"


def transaction_triples(records: DataFrame) -> DataFrame:
    """Distinct archive triples of the records whose value is a JSON object."""
    tx = keep_where(with_items(parse_transactions(records)), "is_object")
    triples = tx.select(
        items_json(F.col("items")).alias("product"),
        F.coalesce(F.col("customer_id"), F.lit(MISSING)).alias("customer_id"),
        F.coalesce(F.col("purchase_date"), F.lit(MISSING)).alias("purchase_date"),
    )
    return triples.distinct()


def canonical_archive(archive: DataFrame) -> DataFrame:
    """Archive rows with ``product`` rewritten in canonical form, so that item lists
    equal as JSON compare equal as text whatever their spacing. Rows whose product cannot
    be read match nothing and are left out."""
    readable = parse_items(F.col("product")).isNotNull() | (F.trim("product") == "null")
    return archive.where(readable).select(
        items_json(parse_items(F.col("product"))).alias("product"),
        "customer_id",
        "purchase_date",
    )


def new_transactions(records: DataFrame, archive: DataFrame) -> DataFrame:
    """Triples of ``records`` not in ``archive`` yet, each once (a shuffled anti-join;
    neither side is assumed small)."""
    return transaction_triples(records).join(canonical_archive(archive), ARCHIVE_COLUMNS, "left_anti")

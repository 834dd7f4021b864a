"""JSON files of transactions, read with the schema inferred from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def json_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
              multi_line: bool = False, sampling_ratio: float = 1.0) -> DataFrame:
    """Read JSON transaction files; a top-level array gives one row per element.

    Without ``schema`` the nested schema is inferred (whole numbers as ``bigint``, fields
    sorted by name), so columns should be selected by name. ``multi_line`` reads each
    file as one document; otherwise each line is one document. A ``schema`` skips the
    inference pass, which matters on large inputs.
    """
    reader = spark.read.option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("samplingRatio", str(sampling_ratio))
    return reader.json(path)


def flatten_file_items(transactions: DataFrame) -> DataFrame:
    """One row per item of scanned transactions: ``transaction_id``, the item fields,
    ``customer_id`` and raw ``purchase_date``; empty and NULL lists give no rows."""
    from pyspark.sql import functions as F

    exploded = transactions.select(
        "transaction_id", F.explode("product").alias("item"), "customer_id", "purchase_date"
    )
    return exploded.select("transaction_id", "item.*", "customer_id", "purchase_date")

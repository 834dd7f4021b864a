"""Small log records built by the tests.

All customers, dates and items below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from basketscore.sources.log import LOG_SCHEMA

# (id, customer, date text, items as (price, quantity) pairs or a raw value text)
GOLDEN = [
    (1, "c1", "08/25/2024", [(1.50, 2), (10.00, 1), (4.25, 4)]),
    (2, "c1", "07/01/2024", [(120.00, 1), (25.00, 2)]),
    (3, "c2", "08/16/2024", [(1.50, 10), (4.25, 2), (10.00, 3)]),
    (4, "c3", "08/16/2024", [(80.00, 1)]),
    (5, "c4", "07/27/2024", [(1.50, 1), (1.50, 1)]),
    (6, "c5", "06/27/2024", [(25.00, 1), (10.00, 1)]),
    (7, "c5", "02/29/2024", [(4.25, 1), (1.50, 1)]),
    (8, "c6", "05/28/2024", [(120.00, 3)]),
    (9, "c7", "08/26/2023", [(1.005, 1), (1.005, 1)]),
    (10, "c8", "09/01/2024", [(10.00, 8)]),
    (11, "c9", "08/20/2024", []),
    (12, None, "08/24/2024", [(500.00, 2)]),
    (13, "c10", "02/30/2024", [(10.00, 1)]),
    (14, "c11", "08/01/2024", [(None, 1)]),
    (15, None, None, "{broken"),
]


def value_of(customer, date, items) -> str:
    if isinstance(items, str):
        return items
    product = [{"name": f"item{i}", "price": p, "quantity": q} for i, (p, q) in enumerate(items)]
    return json.dumps({"customer_id": customer, "purchase_date": date, "product": product})


def log_frame(spark: SparkSession, values: list[tuple[str, str | None]], start: dt.datetime | None = None,
              partitions: int = 2) -> DataFrame:
    """Records with the given (key, value text) pairs, spread over topic partitions."""
    start = start or dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i, (key, value) in enumerate(values):
        rows.append(
            (
                key.encode() if key is not None else None,
                value.encode() if value is not None else None,
                "shop.transactions",
                i % partitions,
                1000 + i // partitions,
                start + dt.timedelta(minutes=i),
                0,
            )
        )
    return spark.createDataFrame(rows, LOG_SCHEMA)


def golden_log(spark: SparkSession, ids) -> DataFrame:
    wanted = set(ids)
    pairs = [(str(i), value_of(c, d, items)) for i, c, d, items in GOLDEN if i in wanted]
    return log_frame(spark, pairs)

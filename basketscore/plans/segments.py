"""What customer segments buy, and which customers changed segment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketscore.catalog import stored
from basketscore.functions.dates import DEFAULT_AS_OF
from basketscore.functions.money import SALES_TYPE
from basketscore.operators.metrics import metrics_of_sums
from basketscore.operators.results import latest_scores
from basketscore.operators.transactions import line_items
from basketscore.plans.rfm import rfm, rfm_from_metrics


def segment_products(records: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Sales of every product per RFM code of its buyers.

    Columns: ``RFM_score``, ``name`` (exact text; NULL for items without a name), ``customers``, ``lines``,
    ``quantity`` and ``sales`` (NULL if no line has one). Lines without a customer are left out.

    Lines are summed per customer and product before anything is joined. The log is thus
    read once, and of a very active customer only one row per product reaches the join with
    the scores, however many lines there are.
    """
    bought = line_items(records, keep=()).groupBy("customer_id", "name").agg(
        F.max("purchase_date").alias("purchase_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("amount").cast(SALES_TYPE).alias("sales"),
    )
    bought = stored(bought, "bought")
    codes = rfm_from_metrics(metrics_of_sums(bought, as_of)).select("customer_id", "RFM_score")
    return bought.join(codes, "customer_id").groupBy("RFM_score", "name").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("lines").alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("sales").cast(SALES_TYPE).alias("sales"),
    )


def score_changes(records: DataFrame, results: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers whose latest code in the result table differs from their code by the log.

    Columns: ``customer_id``, ``old_code`` (NULL if never stored) and ``new_code`` (NULL if the log no longer gives
    one). Setting the new codes, and removing customers without one, makes the stored codes
    equal to the log's.
    """
    new = rfm(records, as_of).select("customer_id", F.col("RFM_score").alias("new_code"))
    old = latest_scores(results).select("customer_id", F.col("RFM_score").alias("old_code"))
    both = old.join(new, "customer_id", "full_outer")
    return both.where(~F.col("old_code").eqNullSafe(F.col("new_code"))).select("customer_id", "old_code", "new_code")

"""How likely each customer is to buy again soon.

The forecast learns from the log's own past: it looks back to earlier days, describes every
customer by what was known then, and compares that with who bought in the days that followed.
A logistic regression on these examples gives the chances for the days to come.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketscore.catalog import stored
from basketscore.functions.dates import before_instant, utc_date
from basketscore.operators.transactions import keep_where, record_sales

#: Earlier days to learn from, one horizon apart.
LOOKS_BACK = 3

#: Days before the forecast in which purchases are counted.
SPANS = (7, 30, 90, 180, 365)

_FEATURES = ("since", "known_for", *(f"last_{days}" for days in SPANS))


def _purchases(records: DataFrame) -> DataFrame:
    """The number of purchases by customer, purchase day and day of arrival."""
    sold = record_sales(records, keep=("timestamp",)).withColumn("_named", F.col("customer_id").isNotNull())
    days = keep_where(sold, "_named").groupBy("customer_id", "purchase_date", utc_date(F.col("timestamp")).alias("arrived"))
    return days.agg(F.count(F.lit(1)).alias("n"))


def _described(purchases: DataFrame, day: dt.date, horizon: int) -> DataFrame:
    """Every customer known before ``day`` by logarithms of purchase counts and of days since the last and first one.

    ``certain`` marks those with a known purchase dated within the horizon.
    """
    before = F.datediff(F.lit(day), F.col("purchase_date"))  # above 0 for purchases before the day
    ago = F.when(before > 0, before)
    never = F.lit(10 * max(SPANS))
    counts = [F.log1p(F.sum(F.when(ago <= days, F.col("n")).otherwise(0))).alias(f"last_{days}") for days in SPANS]
    return purchases.where(F.col("arrived") < F.lit(day)).groupBy("customer_id").agg(
        F.log1p(F.coalesce(F.min(ago), never)).alias("since"),
        F.log1p(F.coalesce(F.max(ago), F.lit(0))).alias("known_for"),
        *counts,
        F.max(F.coalesce((before <= 0) & (before > -horizon), F.lit(False))).alias("certain"),
    )


def repurchase_forecast(records: DataFrame, as_of: dt.date, horizon: int = 30) -> DataFrame:
    """``customer_id`` and ``probability``, the chance of a purchase from ``as_of`` on, within ``horizon`` days.

    Only records that arrived before ``as_of`` are read. Customers without any valid purchase date get a forecast
    too. If the log holds no earlier example, the probability is 0 but for purchases already
    known.
    """
    known = records.where(before_instant(F.col("timestamp"), dt.datetime.combine(as_of, dt.time())))
    purchases = stored(_purchases(known), "purchases")
    examples = []
    for look in range(1, LOOKS_BACK + 1):
        day = as_of - dt.timedelta(days=look * horizon)
        later = F.datediff("purchase_date", F.lit(day))
        buyers = purchases.where((later >= 0) & (later < horizon)).select("customer_id", F.lit(1.0).alias("label")).distinct()
        past = _described(purchases, day, horizon).where(~F.col("certain"))
        examples.append(past.join(buyers, "customer_id", "left").fillna(0.0, ["label"]))
    examples = stored(reduce(DataFrame.unionByName, examples), "examples")
    now = _described(purchases, as_of, horizon)
    if examples.isEmpty():
        return now.select("customer_id", F.col("certain").cast("double").alias("probability"))

    vectors = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    model = LogisticRegression(regParam=1e-4).fit(vectors.transform(examples))
    chance = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(vectors.transform(now)).select(
        "customer_id", F.when(F.col("certain"), 1.0).otherwise(F.coalesce(chance, F.lit(0.0))).alias("probability")
    )

"""Sales per purchase day, kept current while the topic is read as a stream.

Each micro-batch appends what it adds to every day it touches. Transactions, lines and money
are sums over the new records. Buyers count once per day however often they come back, so the
stream remembers the pairs of day and customer it has seen; the pairs of a busy day are spread over
all tasks. Nothing is forgotten, so a record counts however late it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketscore.functions.money import SALES_TYPE
from basketscore.operators.transactions import record_sales

_ADDED = ("transactions", "lines", "buyers", "sales")


def _table(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/daily-sales"


def update_daily_sales(stream: DataFrame, checkpoint: str) -> None:
    """Add everything available on ``stream`` to the daily sales, then stop.

    The totals are stored in the checkpoint folder, beside the positions they belong to: a
    restart goes on with both, and a new checkpoint starts both from the beginning.
    """
    sold = record_sales(stream)
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    totals = sold.select("purchase_date", one.alias("transactions"), "lines", zero.alias("buyers"), "sales")
    pairs = sold.where(F.col("customer_id").isNotNull()).select("purchase_date", "customer_id").dropDuplicates()
    buyers = pairs.select("purchase_date", zero.alias("transactions"), zero.alias("lines"), one.alias("buyers"), F.lit(None).cast(SALES_TYPE).alias("sales"))

    def add(batch: DataFrame, batch_id: int) -> None:
        days = batch.groupBy("purchase_date").agg(*(F.sum(name).alias(name) for name in _ADDED))
        days.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(_table(checkpoint))

    writer = totals.unionByName(buyers).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def daily_sales(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The stored totals: ``purchase_date`` (NULL for lines without a valid date), ``transactions``, ``lines``,
    ``buyers`` and ``sales`` (NULL if no line has an amount).

    A batch that was repeated after a failure is stored again with the same rows and counts once.
    """
    added = spark.read.parquet(_table(checkpoint)).dropDuplicates(["purchase_date", "batch_id"])
    totals = added.groupBy("purchase_date").agg(*(F.sum(name).alias(name) for name in _ADDED))
    return totals.withColumn("sales", F.col("sales").cast(SALES_TYPE))

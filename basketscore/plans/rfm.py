"""RFM scoring plans.

Each plan is lazy: it returns a DataFrame and leaves the action to the caller, so the
same code serves batch jobs, ``foreachBatch`` of a stream and tests.

The shape of the flagship plan:

    records -> parse -> explode to lines -> one groupBy per customer
            -> cut points (distributed exact selection)  -> scalar subquery
            -> score projection -> drop the NULL customer

The customer aggregate is the only shuffle of line-sized data; the cut points read
the aggregated metrics again through exchange reuse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketscore.functions.dates import DEFAULT_AS_OF, days_since, utc_date
from basketscore.functions.scoring import score_fewer_is_better, score_more_is_better
from basketscore.operators.metrics import customer_metrics, metrics_of_sums
from basketscore.operators.quantiles import exact_cuts, quartile_cuts
from basketscore.operators.scoring import apply_cuts, join_scores, named_customers, rfm_result
from basketscore.operators.transactions import line_items, record_sales

#: Stands for the day of records without a timestamp while days are grouped.
_NO_DAY = dt.date(1000, 1, 1)


def score_metrics(metrics: DataFrame, by: tuple[str, ...] = (), method: str = "exact", accuracy: int | None = None) -> DataFrame:
    """Cut points over ``metrics`` (NULL customer included) and the three scores."""
    cuts = quartile_cuts(metrics, by, method=method, accuracy=accuracy)
    return apply_cuts(metrics, cuts, by)


def rfm_from_lines(
    lines: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    by: tuple[str, ...] = (),
    method: str = "exact",
    accuracy: int | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Score the customers of ``lines`` (``customer_id``, ``purchase_date``, ``amount``)."""
    metrics = customer_metrics(lines, as_of, by)
    return rfm_result(score_metrics(metrics, by, method, accuracy), by, keep)


def rfm(
    records: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    method: str = "exact",
    accuracy: int | None = None,
) -> DataFrame:
    """Score every customer of a batch of log records.

    Columns: ``customer_id``, ``purchase_date`` (date), ``total_price`` (double),
    ``recency_score``, ``frequency_score``, ``monetary_score`` (1..4), ``RFM_score``.
    A customer with no valid date scores recency 1; one with no valid amount scores
    monetary 4, the top score. No lines give no rows.
    """
    return rfm_from_lines(line_items(records, keep=()), as_of, method=method, accuracy=accuracy)


def rfm_distinct_records(records: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """As :func:`rfm`, after collapsing records with identical key and value bytes.

    Records are parsed where they are read. Only their sums cross the shuffle that removes
    repeats, with the key and a SHA-256 of the value in place of the value itself.
    """
    marked = records.withColumn("digest", F.sha2("value", 256))
    sums = record_sales(marked, keep=("key", "digest")).dropDuplicates(["key", "digest"])
    return rfm_from_metrics(metrics_of_sums(sums, as_of))


def daily_batch_rfm(records: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Score each UTC day of arrivals on its own, as daily stream runs do.

    All days are scored in one job: metrics and cut points are grouped by
    ``batch_date`` instead of looping over days on the driver.

    A day that can't be NULL keeps Spark from filtering one side of the join with the cut
    points, so that both sides read the same shuffle and the log is parsed once.
    """
    day = F.coalesce(utc_date(F.col("timestamp")), F.lit(_NO_DAY))
    lines = line_items(records.withColumn("batch_date", day), keep=("batch_date",))
    scored = rfm_from_lines(lines, as_of, by=("batch_date",))
    return scored.withColumn("batch_date", F.nullif("batch_date", F.lit(_NO_DAY)))


def rfm_from_metrics(metrics: DataFrame) -> DataFrame:
    """Score stored per-customer metrics (``customer_id``, ``purchase_date``, ``days``,
    ``frequency``, ``total``)."""
    return rfm_result(score_metrics(metrics))


def segment_summary(scores: DataFrame) -> DataFrame:
    """Customers and money per RFM code, with each code's share of all customers.

    ``scores`` must carry ``total`` (exact decimal) or ``total_price``.
    """
    money = F.col("total") if "total" in scores.columns else F.col("total_price").cast("decimal(38,2)")
    per_code = scores.groupBy("RFM_score").agg(
        F.count("*").alias("customers"),
        F.sum(money).cast("double").alias("total_price"),
    )
    all_customers = per_code.select(F.sum("customers")).scalar()
    return per_code.select(
        "RFM_score",
        "customers",
        "total_price",
        (F.col("customers") / all_customers).alias("share"),
    )


def metric_scores(lines: DataFrame, metric: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One metric of every customer and its score, from an aggregate and cut points of that metric alone.

    ``metric`` is ``recency`` (columns ``purchase_date``, ``days``), ``monetary`` (``total``, ``total_price``) or ``frequency``;
    the score is in ``<metric>_score``. The group of lines without a customer is included.
    """
    customers = lines.groupBy("customer_id")
    if metric == "recency":
        values = customers.agg(F.max("purchase_date").alias("purchase_date")).withColumn("days", days_since(F.col("purchase_date"), as_of))
        column, rule = F.col("days"), score_fewer_is_better
    elif metric == "monetary":
        values = customers.agg(F.sum("amount").alias("total")).withColumn("total_price", F.col("total").cast("double"))
        column, rule = F.col("total"), score_more_is_better
    else:
        values = customers.agg(F.count("customer_id").alias("frequency"))
        column, rule = F.col("frequency"), score_more_is_better
    cuts = exact_cuts(values.select(column.cast("double").alias("v")).where(F.col("v").isNotNull()), [])
    table = cuts.groupBy().agg(*[F.max(F.when(F.col("k") == F.lit(i), F.col("cut"))).alias(f"c{i}") for i in range(3)])
    bound = values.withColumn("_c", table.select(F.struct("c0", "c1", "c2").alias("c")).scalar())
    return bound.withColumn(f"{metric}_score", rule(column, F.col("_c.c0"), F.col("_c.c1"), F.col("_c.c2"))).drop("_c")


def single_score(lines: DataFrame, metric: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One metric's score per customer: ``customer_id``, the metric, its score."""
    column = {"recency": "days", "frequency": "frequency", "monetary": "total_price"}[metric]
    return named_customers(metric_scores(lines, metric, as_of)).select("customer_id", column, f"{metric}_score")


def rfm_three_aggregates(lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Scores built the long way: one aggregate per metric, each scored against its own
    cut points, then joined on the customer.

    Returns the same rows as :func:`rfm_from_lines`; it costs three shuffles of the
    lines and two joins where the flagship plan needs one aggregate and no join.
    """
    return join_scores(*(metric_scores(lines, metric, as_of) for metric in ("recency", "monetary", "frequency")))

"""Score customers against cut points and build the RFM result.

With one set of cuts for all customers, the cuts enter the plan as a scalar subquery:
Spark computes the one-row cut table once and the scoring stays a projection over the
customer metrics, with no join and no exchange of its own. With cuts per group (for
example per daily batch) the cut table has one row per group and is joined on the
group columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketscore.functions.scoring import rfm_code, score_fewer_is_better, score_more_is_better
from basketscore.operators.transactions import keep_where

RESULT_COLUMNS = (
    "customer_id",
    "purchase_date",
    "total_price",
    "recency_score",
    "frequency_score",
    "monetary_score",
    "RFM_score",
)


def _score_columns(cut) -> list[Column]:
    r = score_fewer_is_better(F.col("days"), cut("r1"), cut("r2"), cut("r3"))
    f = score_more_is_better(F.col("frequency"), cut("f1"), cut("f2"), cut("f3"))
    m = score_more_is_better(F.col("total"), cut("m1"), cut("m2"), cut("m3"))
    return [r.alias("recency_score"), f.alias("frequency_score"), m.alias("monetary_score")]


def apply_cuts(metrics: DataFrame, cuts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``recency_score``, ``frequency_score`` and ``monetary_score`` to every row of
    ``metrics`` (the NULL-customer group included)."""
    if not by:
        # One scalar subquery bound to a column, so the cut plan runs once.
        table = cuts.select(F.struct(*cuts.columns).alias("c")).scalar()
        bound = metrics.withColumn("_cuts", table)
        return bound.select(*metrics.columns, *_score_columns(lambda name: F.col("_cuts")[name]))
    # One row of cuts per group (for example per day): bounded by the number of groups,
    # not by the data, so it is broadcast rather than shuffled against the customers.
    joined = metrics.join(F.broadcast(cuts), list(by), "left")
    return joined.select(*metrics.columns, *_score_columns(F.col))


def named_customers(scored: DataFrame) -> DataFrame:
    """Drop the NULL-customer group after scoring. The filter must stay here: pushed
    below the customer aggregate it would change that aggregate, which the cut points
    read too, so the two could no longer share one shuffle."""
    return keep_where(scored.withColumn("_named", F.col("customer_id").isNotNull()), "_named").drop("_named")


def rfm_result(scored: DataFrame, by: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop the NULL-customer group and add ``RFM_score``; columns ``by``,
    :data:`RESULT_COLUMNS` and ``keep``."""
    named = named_customers(scored).withColumn(
        "RFM_score", rfm_code(F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score"))
    )
    return named.select(*by, *RESULT_COLUMNS, *keep)


def join_scores(recency: DataFrame, monetary: DataFrame, frequency: DataFrame) -> DataFrame:
    """Combine three per-customer score tables by inner equi-joins on the customer.

    This is the three-aggregate form of the scoring: each input is one aggregate keyed
    by ``customer_id``, so each join is one to one and drops the NULL customer. It costs
    two extra shuffles; :func:`rfm_result` over a single aggregate returns the same rows
    and is what the plans use.
    """
    joined = recency.join(monetary, "customer_id").join(frequency, "customer_id")
    return joined.select(
        "customer_id",
        "purchase_date",
        "total_price",
        "recency_score",
        "frequency_score",
        "monetary_score",
        rfm_code(F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")).alias("RFM_score"),
    )

"""Job entry points over a warehouse folder.

Each function takes a ``SparkSession`` and the folder holding the tables as
``<name>.parquet`` and returns the job's result as a lazy DataFrame. They are the
batch forms of the jobs; the operators they compose live in the subpackages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketscore.catalog import read_table
from basketscore.functions.dates import DEFAULT_AS_OF
from basketscore.operators import metrics as M
from basketscore.operators.quantiles import quartiles_by_metric
from basketscore.operators.transactions import line_items
from basketscore.plans import rfm as plans


def _log(spark: SparkSession, root: str, spread: bool = True) -> DataFrame:
    return read_table(spark, root, "txn_log", spread)


def _lines(spark: SparkSession, root: str, keep=("partition", "offset")) -> DataFrame:
    return line_items(_log(spark, root), keep=keep)


def rfm(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Flagship: score every customer from every record of the transaction log."""
    return plans.rfm(_log(spark, root), as_of)


def rfm_approx(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Flagship scoring with KLL sketch cut points (rank error about 0.14% of n)."""
    return plans.rfm(_log(spark, root), as_of, method="approx")


def rfm_distinct_records(spark: SparkSession, root: str) -> DataFrame:
    """Flagship scoring with re-sent records (same key and value) counted once."""
    return plans.rfm_distinct_records(_log(spark, root))


def daily_batch_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Each UTC day of arrivals scored on its own, with that day's cut points."""
    return plans.daily_batch_rfm(_log(spark, root))


def customer_metrics(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: last purchase date, days to the as-of day, line count, money."""
    m = M.customer_metrics(_lines(spark, root, keep=()), as_of)
    return m.select("customer_id", "purchase_date", "days", "frequency", "total_price")


def last_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid purchase date per customer over all log lines."""
    return M.last_purchase(_lines(spark, root, keep=()))


def line_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Purchased lines per customer (0 for the NULL-customer group)."""
    return M.line_frequency(_lines(spark, root, keep=()))


def monetary_total(spark: SparkSession, root: str) -> DataFrame:
    """Exact sum of cent-rounded line amounts per customer."""
    return M.monetary_total(_lines(spark, root, keep=()))


def monetary_unrounded(spark: SparkSession, root: str) -> DataFrame:
    """Sum of unrounded quantity * price products per customer."""
    return M.monetary_unrounded(_lines(spark, root, keep=()))


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.customer_metrics(_lines(spark, root, keep=()))


def exact_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartile cut points of days, line count and money across customers."""
    return quartiles_by_metric(_metrics(spark, root))


def approx_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """KLL sketch quartile cut points, rank error about 0.14% of n."""
    return quartiles_by_metric(_metrics(spark, root), method="approx")


def _single(spark: SparkSession, root: str, metric: str) -> DataFrame:
    return plans.single_score(_lines(spark, root, keep=()), metric)


def recency_score(spark: SparkSession, root: str) -> DataFrame:
    """Days since the last purchase and the recency score per customer."""
    return _single(spark, root, "recency")


def frequency_score(spark: SparkSession, root: str) -> DataFrame:
    """Line count and the frequency score per customer."""
    return _single(spark, root, "frequency")


def monetary_score(spark: SparkSession, root: str) -> DataFrame:
    """Money spent and the monetary score per customer."""
    return _single(spark, root, "monetary")


def rfm_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers, money and share of customers per RFM code of the flagship scores."""
    scores = plans.rfm_from_lines(_lines(spark, root, keep=()), keep=("total",))
    return plans.segment_summary(scores)


def line_items_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per purchased item of every log record."""
    return _lines(spark, root)


def parse_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Customer, raw purchase date and raw product text of every log record."""
    from basketscore.operators.transactions import parse_transactions

    tx = parse_transactions(_log(spark, root))
    return tx.select("partition", "offset", "customer_id", "purchase_date", "product")


def parse_items(spark: SparkSession, root: str) -> DataFrame:
    """The typed item list of every log record."""
    from basketscore.operators.transactions import parse_items as items, parse_transactions

    return items(parse_transactions(_log(spark, root))).select("partition", "offset", "items")


def parse_purchase_date(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw purchase-date text of the log and the date it denotes."""
    from basketscore.functions.dates import parse_purchase_date as parse
    from basketscore.operators.transactions import parse_transactions

    from basketscore.operators.transactions import keep_where

    raw = parse_transactions(_log(spark, root)).select(F.col("purchase_date").alias("raw"))
    present = keep_where(raw.withColumn("_present", F.col("raw").isNotNull()), "_present").select("raw")
    return present.distinct().select("raw", parse(F.col("raw")).alias("purchase_date"))


def row_id(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed record with a unique 64-bit row id."""
    from basketscore.operators.transactions import parse_transactions, with_row_id

    tx = with_row_id(parse_transactions(_log(spark, root)))
    return tx.select("partition", "offset", "row_id", "customer_id", "purchase_date")


def log_read(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the topic with key and value decoded as text."""
    from basketscore.sources.log import decode_records

    return decode_records(_log(spark, root, spread=False))


def _results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rfm_table")


def result_readback(spark: SparkSession, root: str) -> DataFrame:
    """The result table with typed columns."""
    from basketscore.operators.results import typed_results

    return typed_results(_results(spark, root))


def latest_scores(spark: SparkSession, root: str) -> DataFrame:
    """The most recently appended result row of each customer, typed."""
    from basketscore.operators.results import latest_scores as latest

    return latest(_results(spark, root))


def result_retry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Result rows written twice by retried runs."""
    from basketscore.operators.results import retry_duplicates

    return retry_duplicates(_results(spark, root))


def score_migration(spark: SparkSession, root: str) -> DataFrame:
    """Customers moving between RFM codes from their previous to their latest score."""
    from basketscore.operators.results import score_migration as migration

    return migration(_results(spark, root))


def result_append(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """New result rows for the flagship scores, ids continuing after the table's largest."""
    from basketscore.operators.results import next_result_rows

    scored = plans.rfm_from_lines(_lines(spark, root, keep=()), as_of, keep=("total",))
    return next_result_rows(scored, _results(spark, root))


def consumer_positions(spark: SparkSession, root: str) -> DataFrame:
    """Each consumer group's position per partition and its unread record count."""
    from basketscore.operators.positions import consumer_positions as positions

    return positions(read_table(spark, root, "read_positions"), _log(spark, root, spread=False))


def resume_from_positions(spark: SparkSession, root: str, group_id: str = "rfm-scorer") -> DataFrame:
    """Scores of the records at or after the scorer group's stored positions."""
    from basketscore.operators.positions import records_in, unread_ranges

    ranges = unread_ranges(_log(spark, root, spread=False), read_table(spark, root, "read_positions"), group_id)
    return plans.rfm(records_in(_log(spark, root), ranges))


def log_resends(spark: SparkSession, root: str) -> DataFrame:
    """Records published more than once with the same key and value."""
    from basketscore.operators.audit import log_resends as resends

    return resends(_log(spark, root, spread=False))


def log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Log records that yield no line, with the reason."""
    from basketscore.operators.audit import log_quarantine as quarantine

    return quarantine(_log(spark, root))


def transaction_archive(spark: SparkSession, root: str) -> DataFrame:
    """Parsed transactions of the log not archived yet, as archive triples."""
    from basketscore.operators.archive import new_transactions

    return new_transactions(_log(spark, root), read_table(spark, root, "txn_archive"))


def _fetches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_fetches")


def feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction of the accepted feed responses, product kept as JSON text."""
    from basketscore.operators.feed import feed_transactions

    return feed_transactions(_fetches(spark, root))


def feed_publish(spark: SparkSession, root: str) -> DataFrame:
    """Keyed records the feed responses publish to the topic."""
    from basketscore.operators.feed import feed_records

    return feed_records(_fetches(spark, root))


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Fetches and feed elements that cannot be published, with the reason."""
    from basketscore.operators.feed import feed_quarantine as quarantine

    return quarantine(_fetches(spark, root))


def feed_file_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per item of the accepted feed bodies."""
    from basketscore.operators.feed import feed_lines

    return feed_lines(_fetches(spark, root))


def frequency_by_transaction_id(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines per customer that carry a transaction id."""
    from basketscore.operators.feed import feed_lines

    return M.line_frequency(feed_lines(_fetches(spark, root)), counted="transaction_id")


def _order_tables(spark: SparkSession, root: str):
    return tuple(read_table(spark, root, t) for t in ("orders", "lineitem", "part"))


def orders_to_records(spark: SparkSession, root: str) -> DataFrame:
    """Transaction-log records built from the shared order tables."""
    from basketscore.operators.orders import orders_to_records as to_records

    return to_records(*_order_tables(spark, root))


def rfm_from_orders(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Flagship scoring of the customers of the shared order tables."""
    from basketscore.operators.orders import order_metrics

    return plans.rfm_from_metrics(order_metrics(*_order_tables(spark, root), as_of))


def join_scores(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Scores from three per-metric aggregates joined on the customer (equal to ``rfm``)."""
    return plans.rfm_three_aggregates(_lines(spark, root, keep=()), as_of)


def arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Log records per lag bucket between purchase day and arrival day."""
    from basketscore.operators.quality import arrival_lag as lag

    return lag(_log(spark, root))


def customer_id_variants(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids that differ only in spacing, leading zeros or number vs. text."""
    from basketscore.operators.quality import customer_id_variants as variants

    return variants(_log(spark, root))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share a basket, with confidence and lift."""
    from basketscore.operators.baskets import bought_together as pairs

    return pairs(_log(spark, root))


def segment_products(spark: SparkSession, root: str) -> DataFrame:
    """Sales of every product per RFM code of its buyers."""
    from basketscore.plans.segments import segment_products as products

    return products(_log(spark, root))


def score_changes(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose stored RFM code no longer matches the log."""
    from basketscore.plans.segments import score_changes as changes

    return changes(_log(spark, root), _results(spark, root))


def customer_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Customers in ``k`` groups of similar recency, frequency and money spent."""
    from basketscore.operators.clusters import customer_clusters as clusters

    return clusters(_metrics(spark, root), k)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Buyers and sales of each first-purchase month in the months after it."""
    from basketscore.plans.retention import cohort_retention as retention

    return retention(_log(spark, root))


def repurchase_forecast(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 7, 27), horizon: int = 30) -> DataFrame:
    """The chance that each customer buys again within ``horizon`` days.

    By default the last 30 days of the log are left out, so that the forecast can be checked.
    """
    from basketscore.plans.forecast import repurchase_forecast as forecast

    return forecast(_log(spark, root), as_of, horizon)

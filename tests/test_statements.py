"""The Spark jobs agree with their DuckDB statements on the sf0.01 tables."""

from __future__ import annotations

import pytest

from basketscore import jobs, statements
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    ("rfm", jobs.rfm, statements.CUSTOMER_RFM_SCORES_SQL),
    ("join_scores", jobs.join_scores, statements.CUSTOMER_RFM_SCORES_SQL),
    ("line_items", jobs.line_items_table, statements.LOG_LINE_ITEMS_SQL),
    ("customer_metrics", jobs.customer_metrics, statements.CUSTOMER_METRICS_SQL),
    ("last_purchase", jobs.last_purchase, statements.LAST_PURCHASE_SQL),
    ("line_frequency", jobs.line_frequency, statements.LINE_FREQUENCY_SQL),
    ("monetary_total", jobs.monetary_total, statements.MONETARY_TOTAL_SQL),
    ("exact_quartiles", jobs.exact_quartiles, statements.QUARTILE_CUTS_SQL),
    ("recency_score", jobs.recency_score, statements.RECENCY_SCORES_SQL),
    ("frequency_score", jobs.frequency_score, statements.FREQUENCY_SCORES_SQL),
    ("monetary_score", jobs.monetary_score, statements.MONETARY_SCORES_SQL),
    ("rfm_segment_summary", jobs.rfm_segment_summary, statements.SEGMENT_SUMMARY_SQL),
    ("rfm_from_orders", jobs.rfm_from_orders, statements.ORDER_RFM_SCORES_SQL),
    ("resume_from_positions", jobs.resume_from_positions, statements.RESUMED_RFM_SCORES_SQL),
    ("consumer_positions", jobs.consumer_positions, statements.CONSUMER_POSITIONS_SQL),
    ("log_resends", jobs.log_resends, statements.LOG_RESENDS_SQL),
    ("log_quarantine", jobs.log_quarantine, statements.LOG_QUARANTINE_SQL),
    ("result_readback", jobs.result_readback, statements.TYPED_RESULTS_SQL),
    ("cohort_retention", jobs.cohort_retention, statements.COHORT_RETENTION_SQL),
    ("bought_together", jobs.bought_together, statements.PRODUCT_PAIRS_SQL),
    ("segment_products", jobs.segment_products, statements.SEGMENT_PRODUCTS_SQL),
    ("score_changes", jobs.score_changes, statements.SCORE_CHANGES_SQL),
    ("latest_scores", jobs.latest_scores, statements.LATEST_SCORES_SQL),
    ("result_retry_duplicates", jobs.result_retry_duplicates, statements.RETRY_DUPLICATES_SQL),
    ("score_migration", jobs.score_migration, statements.SCORE_MIGRATION_SQL),
    ("feed_quarantine", jobs.feed_quarantine, statements.FEED_QUARANTINE_SQL),
    ("feed_file_lines", jobs.feed_file_lines, statements.FEED_LINES_SQL),
    ("frequency_by_transaction_id", jobs.frequency_by_transaction_id, statements.FEED_FREQUENCY_SQL),
    ("rfm_distinct_records", jobs.rfm_distinct_records, statements.DISTINCT_RECORD_SCORES_SQL),
    ("daily_batch_rfm", jobs.daily_batch_rfm, statements.DAILY_BATCH_SCORES_SQL),
    ("parse_purchase_date", jobs.parse_purchase_date, statements.PURCHASE_DATES_SQL),
    ("log_read", jobs.log_read, statements.DECODED_LOG_SQL),
    ("arrival_lag", jobs.arrival_lag, statements.ARRIVAL_LAG_SQL),
    ("customer_id_variants", jobs.customer_id_variants, statements.CUSTOMER_ID_VARIANTS_SQL),
]

TABLES = ["txn_log", "rfm_table", "read_positions", "feed_fetches", "orders", "lineitem", "part"]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_statement(spark, sf001, name, job, sql):
    expected = duck_rows(sql, sf001, TABLES)
    actual = job(spark, sf001).collect()
    assert_same_rows(actual, expected, name)

"""Shape of the physical plans: JVM-side expressions only, no cross joins, no
single-partition windows, the JSON parsed once per record."""

from __future__ import annotations

import re

import pytest

from basketscore import jobs

SCORING = ["rfm", "rfm_approx", "rfm_distinct_records", "daily_batch_rfm", "rfm_from_orders", "exact_quartiles",
           "rfm_segment_summary", "resume_from_positions", "result_append", "join_scores"]
OTHERS = ["line_items", "log_quarantine", "transaction_archive", "score_migration", "latest_scores",
          "consumer_positions", "feed_publish", "feed_file_lines", "orders_to_records", "customer_id_variants"]
FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas")


def _plan(spark, sf001, name):
    job = getattr(jobs, "line_items_table" if name == "line_items" else name)
    return job(spark, sf001)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", SCORING + OTHERS)
def test_no_python_or_cross_join_nodes(spark, sf001, name):
    plan = _plan(spark, sf001, name)
    assert not FORBIDDEN.findall(plan)
    assert not re.findall(r"Window \[[^\n]*?\], \[\], \[", plan), "window without partition keys"


@pytest.mark.parametrize("name", ["rfm", "recency_score", "frequency_score", "monetary_score"])
def test_scores_read_the_customer_aggregate_once(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    # After execution the adaptive plan shows the score branch reusing the shuffle the
    # cut branch produced, rather than parsing the log a second time.
    assert "isFinalPlan=true" in final
    assert "ReusedExchange" in final


def test_parse_is_not_pushed_into_filters(spark, sf001):
    plan = jobs.rfm(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    for line in plan.splitlines():
        if "Filter" in line:
            assert "from_json" not in line, line


def test_resumed_scores_read_only_new_offsets(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = jobs.resume_from_positions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\n]*GreaterThanOrEqual\(offset,", plan)


def test_daily_scores_read_the_log_once(spark, sf001):
    df = jobs.daily_batch_rfm(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in final and final.count("FileScan parquet") == 1

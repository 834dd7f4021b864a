"""Hand-computed RFM cases: ties on cuts, NULL customers, bad dates, half cents."""

from __future__ import annotations

import datetime as dt

from basketscore.operators.metrics import customer_metrics
from basketscore.operators.quantiles import quartiles_by_metric
from basketscore.operators.transactions import line_items
from basketscore.plans.rfm import rfm
from tests.records import golden_log, log_frame, value_of

CLEAN = range(1, 11)
DIRTY = range(1, 16)

CLEAN_CODES = {"c1": "444", "c2": "332", "c3": "313", "c4": "221", "c5": "242", "c6": "114", "c7": "121", "c8": "413"}
DIRTY_CODES = {**CLEAN_CODES, "c1": "443", "c4": "231", "c7": "131", "c10": "111", "c11": "214"}


def codes(df):
    return {r.customer_id: r.RFM_score for r in df.collect()}


def test_clean_codes(spark):
    assert codes(rfm(golden_log(spark, CLEAN))) == CLEAN_CODES


def test_dirty_codes(spark):
    assert codes(rfm(golden_log(spark, DIRTY))) == DIRTY_CODES


def test_clean_metrics(spark):
    m = {r.customer_id: r for r in customer_metrics(line_items(golden_log(spark, CLEAN))).collect()}
    assert m["c1"].purchase_date == dt.date(2024, 8, 25) and m["c1"].frequency == 5 and float(m["c1"].total) == 200.0
    assert m["c7"].days == 366 and float(m["c7"].total) == 2.02
    assert m["c8"].days == -6


def test_dirty_cuts(spark):
    metrics = customer_metrics(line_items(golden_log(spark, DIRTY)))
    got = {r.metric: (r.cut1, r.cut2, r.cut3) for r in quartiles_by_metric(metrics).collect()}
    assert got == {"recency": (2.0, 10.0, 60.0), "frequency": (1.0, 1.0, 3.0), "monetary": (10.0, 53.5, 200.0)}


def test_dirty_null_values(spark):
    rows = {r.customer_id: r for r in rfm(golden_log(spark, DIRTY)).collect()}
    assert rows["c10"].purchase_date is None
    assert rows["c11"].total_price is None
    assert None not in rows


def test_single_transaction_scores_411(spark):
    assert codes(rfm(golden_log(spark, [1]))) == {"c1": "411"}


def test_no_lines_no_rows(spark):
    assert rfm(golden_log(spark, [11, 15])).count() == 0
    assert rfm(log_frame(spark, [])).count() == 0


def test_scores_do_not_depend_on_as_of(spark):
    base = codes(rfm(golden_log(spark, DIRTY)))
    assert codes(rfm(golden_log(spark, DIRTY), as_of=dt.date(2031, 1, 1))) == base


def test_scores_do_not_depend_on_partitioning(spark):
    log = golden_log(spark, DIRTY)
    assert codes(rfm(log.repartition(7))) == codes(rfm(log.coalesce(1)))


def test_repeated_records_count_again(spark):
    once = [(str(i), value_of("x", "08/01/2024", [(1.0, 1)])) for i in range(1)]
    m = customer_metrics(line_items(log_frame(spark, once * 3))).collect()
    assert m[0].frequency == 3


def test_three_join_form_agrees(spark):
    from basketscore.operators.quantiles import quartile_cuts
    from basketscore.operators.scoring import apply_cuts, join_scores

    log = golden_log(spark, DIRTY)
    metrics = customer_metrics(line_items(log))
    scored = apply_cuts(metrics, quartile_cuts(metrics))
    recency = scored.select("customer_id", "purchase_date", "recency_score")
    monetary = scored.select("customer_id", "total_price", "monetary_score")
    frequency = scored.select("customer_id", "frequency_score")
    assert codes(join_scores(recency, monetary, frequency)) == DIRTY_CODES

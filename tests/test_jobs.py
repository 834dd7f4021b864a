"""Job-level checks on the sf0.01 tables where no SQL statement applies."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F

from basketscore import jobs
from basketscore.catalog import read_table

METRIC_COLUMN = {"recency": "days", "frequency": "frequency", "monetary": "total_price"}


def _values(spark, root, metric):
    col = METRIC_COLUMN[metric]
    return sorted(r[0] for r in jobs.customer_metrics(spark, root).select(col).collect() if r[0] is not None)


def test_approx_cuts_within_rank_error(spark, sf001):
    for r in jobs.approx_quartiles(spark, sf001).collect():
        values = _values(spark, sf001, r.metric)
        n = len(values)
        for p, cut in zip((0.25, 0.5, 0.75), (r.cut1, r.cut2, r.cut3)):
            target = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(values) if v == cut]
            assert positions, (r.metric, cut)
            assert min(abs(pos - target) for pos in positions) <= 0.01 * n


def test_approx_scores_differ_only_between_cuts(spark, sf001):
    exact = {r.customer_id: r for r in jobs.rfm(spark, sf001).collect()}
    approx = {r.customer_id: r for r in jobs.rfm_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for cid, e in exact.items():
        a = approx[cid]
        assert (a.purchase_date, a.total_price) == (e.purchase_date, e.total_price)
        assert a.RFM_score == f"{a.recency_score}{a.frequency_score}{a.monetary_score}"
        assert abs(a.recency_score - e.recency_score) <= 1
        assert abs(a.frequency_score - e.frequency_score) <= 1
        assert abs(a.monetary_score - e.monetary_score) <= 1


def test_result_append_rows(spark, sf001):
    new = jobs.result_append(spark, sf001).collect()
    top = read_table(spark, sf001, "rfm_table").agg(F.max("transaction_id")).first()[0]
    assert sorted(r.transaction_id for r in new) == list(range(top + 1, top + 1 + len(new)))
    scores = {r.customer_id: r for r in jobs.rfm(spark, sf001).collect()}
    assert {r.customer_id for r in new} == set(scores)
    for r in new:
        s = scores[r.customer_id]
        assert r.total_price is None or re.fullmatch(r"-?[0-9]+\.[0-9]{2}", r.total_price)
        assert r.purchase_date is None or re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00:00", r.purchase_date)
        assert r.RFM_score == s.RFM_score and r.recency_score == str(s.recency_score)


def test_row_ids_unique(spark, sf001):
    ids = jobs.row_id(spark, sf001)
    assert ids.count() == read_table(spark, sf001, "txn_log").count()
    assert ids.select("row_id").distinct().count() == ids.count()
    assert ids.where(F.col("row_id").isNull()).count() == 0


def test_monetary_unrounded_close_to_python(spark, sf001):
    lines = jobs.line_items_table(spark, sf001).collect()
    sums = {}
    for line in lines:
        if line.price is not None and line.quantity is not None and math.isfinite(line.price * line.quantity):
            sums[line.customer_id] = sums.get(line.customer_id, 0.0) + line.quantity * line.price
    got = {r.customer_id: r.total_price for r in jobs.monetary_unrounded(spark, sf001).collect()}
    for cid, total in got.items():
        if cid in sums:
            assert math.isclose(total, sums[cid], rel_tol=1e-9, abs_tol=1e-6)
        else:
            assert total is None

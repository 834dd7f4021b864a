"""Properties of the scores over generated logs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketscore.operators.metrics import customer_metrics
from basketscore.operators.quantiles import quartile_cuts
from basketscore.operators.scoring import apply_cuts
from basketscore.operators.transactions import line_items
from tests.records import log_frame, value_of

# Generated customers, dates and items; all made up.
customers = st.sampled_from(["a", "b", "c", "d", "e", "f", None])
dates = st.sampled_from(["08/25/2024", "8/1/2024", "07/04/2024", "12/31/2023", "02/30/2024", None])
items = st.lists(st.tuples(st.sampled_from([0.5, 1.005, 2.25, 10.0, 99.99, None]), st.integers(0, 5)), max_size=4)
logs = st.lists(st.tuples(customers, dates, items), min_size=1, max_size=25)

FAST = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _scored(spark, txns, partitions=2):
    values = [(str(i), value_of(c, d, its)) for i, (c, d, its) in enumerate(txns)]
    log = log_frame(spark, values).repartition(partitions)
    metrics = customer_metrics(line_items(log, keep=()))
    return apply_cuts(metrics, quartile_cuts(metrics)).collect()


@FAST
@given(txns=logs)
def test_scores_in_range_and_monotone(spark, txns):
    rows = _scored(spark, txns)
    for r in rows:
        assert r.recency_score in (1, 2, 3, 4)
        assert r.frequency_score in (1, 2, 3, 4)
        assert r.monetary_score in (1, 2, 3, 4)
    for a in rows:
        for b in rows:
            if a.days is not None and b.days is not None and a.days < b.days:
                assert a.recency_score >= b.recency_score
            if a.frequency < b.frequency:
                assert a.frequency_score <= b.frequency_score
            if a.total is not None and b.total is not None and a.total < b.total:
                assert a.monetary_score <= b.monetary_score


@FAST
@given(txns=logs)
def test_scores_ignore_order_and_partitioning(spark, txns):
    first = {r.customer_id: (r.recency_score, r.frequency_score, r.monetary_score) for r in _scored(spark, txns, 1)}
    second = {r.customer_id: (r.recency_score, r.frequency_score, r.monetary_score) for r in _scored(spark, txns[::-1], 5)}
    assert first == second

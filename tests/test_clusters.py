"""Customer clusters against the error bounds, and on few and equal customers made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from basketscore import jobs
from basketscore.operators.clusters import customer_clusters

METRICS = "customer_id string, days int, frequency long, total_price double"


def _cost(points: np.ndarray, clusters: np.ndarray) -> float:
    return sum(((points[clusters == c] - points[clusters == c].mean(0)) ** 2).sum() for c in np.unique(clusters))


def _lloyd(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centers = points[rng.choice(len(points), k, replace=False)]
    for _ in range(60):
        nearest = ((points[:, None] - centers) ** 2).sum(2).argmin(1)
        centers = np.array([points[nearest == i].mean(0) if (nearest == i).any() else points[rng.integers(len(points))] for i in range(k)])
    return nearest


@pytest.mark.parametrize("k", [4, 7])
def test_clusters_are_near_the_best_known(spark, sf001, k):
    found = {row.customer_id: row.cluster for row in jobs.customer_clusters(spark, sf001, k).collect()}
    metrics = [row for row in jobs.customer_metrics(spark, sf001).collect() if row.customer_id is not None]
    assert found.keys() == {row.customer_id for row in metrics}
    whole = [row for row in metrics if row.days is not None and row.total_price is not None]
    assert all(found[row.customer_id] is None for row in metrics if row not in whole)

    raw = np.array([[row.days, row.frequency, row.total_price] for row in whole], float)
    logs = np.sign(raw) * np.log1p(np.abs(raw))
    points = (logs - logs.mean(0)) / logs.std(0)
    clusters = np.array([found[row.customer_id] for row in whole])
    assert set(clusters) == set(range(k))
    centers = np.array([points[clusters == c].mean(0) for c in range(k)])
    distances = ((points[:, None] - centers) ** 2).sum(2)
    assert (distances[np.arange(len(points)), clusters] <= distances.min(1) + 1e-9).mean() >= 0.99
    best = min(_cost(points, _lloyd(points, k, seed)) for seed in range(30))
    assert _cost(points, clusters) <= 1.15 * best


def test_few_different_customers(spark):
    rows = [(f"c{i}", 5, 1, 2.0) for i in range(50)] + [("x", 9, 1, 2.0), ("none", None, 3, 1.0), ("free", 1, 3, None), (None, 1, 0, 7.0)]
    found = {row.customer_id: row.cluster for row in customer_clusters(spark.createDataFrame(rows, METRICS)).collect()}
    assert len(found) == 53 and found["none"] is None and found["free"] is None
    assert len({found[f"c{i}"] for i in range(50)}) == 1 and found["x"] != found["c0"]
    rows = [(f"c{i}", i % 4, 1, 2.0) for i in range(40)]
    found = customer_clusters(spark.createDataFrame(rows, METRICS)).collect()
    assert len({(row.cluster, int(row.customer_id[1:]) % 4) for row in found}) == 4
    assert customer_clusters(spark.createDataFrame([], METRICS)).count() == 0


def test_a_rare_customer_outside_the_sample_gets_a_cluster(spark, monkeypatch):
    monkeypatch.setattr("basketscore.operators.clusters.SAMPLE", 3)
    rows = [(f"c{i}", 5, 1, 2.0) for i in range(200)] + [("a", 500, 1, 2.0), ("b", 5, 900, 2.0), ("c", 5, 1, 1e6)]
    found = {row.customer_id: row.cluster for row in customer_clusters(spark.createDataFrame(rows, METRICS)).collect()}
    assert len({found[c] for c in ("a", "b", "c", "c0")}) == 4

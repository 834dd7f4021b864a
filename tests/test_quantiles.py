"""Distributed exact quantile selection equals the brute-force rank ``ceil(p*n)``."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from basketscore.operators.quantiles import approx_cuts, exact_cuts


def brute(values, p):
    ordered = sorted(values)
    return float(ordered[math.ceil(p * len(ordered)) - 1])


def datasets():
    rng = random.Random(7)
    yield "single", {"a": [5.0]}
    yield "two", {"a": [2.0, 1.0]}
    yield "ties", {"a": [1.0] * 40 + [2.0] * 3 + [3.0] * 57}
    yield "hot value", {"a": [7.0] * 3000 + [rng.uniform(0, 100) for _ in range(2000)]}
    yield "unique", {"a": [rng.uniform(-1e6, 1e6) for _ in range(6000)]}
    yield "cents", {"a": [round(rng.lognormvariate(5, 2), 2) for _ in range(5000)], "b": [float(rng.randint(0, 30)) for _ in range(4000)]}


@pytest.mark.parametrize("name,data", list(datasets()), ids=[d[0] for d in datasets()])
@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_exact_cuts_match_brute_force(spark, name, data, accuracy):
    rows = [(key, v) for key, vs in data.items() for v in vs]
    values = spark.createDataFrame(rows, "metric string, v double").repartition(5)
    got = {(r.metric, r.k): r.cut for r in exact_cuts(values, ["metric"], accuracy=accuracy).collect()}
    for key, vs in data.items():
        for k, p in enumerate((0.25, 0.5, 0.75)):
            assert got[(key, k)] == brute(vs, p), (key, p)


def test_exact_cuts_per_group(spark):
    rng = random.Random(3)
    rows = [(g, "m", float(rng.randint(0, 50))) for g in range(6) for _ in range(rng.randint(1, 300))]
    values = spark.createDataFrame(rows, "g int, metric string, v double")
    got = {(r.g, r.k): r.cut for r in exact_cuts(values, ["g", "metric"], accuracy=30).collect()}
    for g in range(6):
        vs = [v for gg, _, v in rows if gg == g]
        for k, p in enumerate((0.25, 0.5, 0.75)):
            assert got[(g, k)] == brute(vs, p)


def test_approx_cuts_within_rank_error(spark):
    rng = random.Random(11)
    vs = [rng.uniform(0, 1000) for _ in range(20_000)]
    values = spark.createDataFrame([("a", v) for v in vs], "metric string, v double")
    ordered = sorted(vs)
    n = len(vs)
    for r in approx_cuts(values, ["metric"]).collect():
        p = (0.25, 0.5, 0.75)[r.k]
        pos = ordered.index(r.cut) + 1
        assert abs(pos - math.ceil(p * n)) <= 0.01 * n


def test_empty_values_give_no_cuts(spark):
    values = spark.createDataFrame([], "metric string, v double").where(F.lit(True))
    assert exact_cuts(values, ["metric"]).count() == 0


@pytest.mark.parametrize("name,data", list(datasets()), ids=[d[0] for d in datasets()])
def test_cuts_outside_the_narrow_range_are_found(spark, name, data):
    rows = [(key, v) for key, vs in data.items() for v in vs]
    values = spark.createDataFrame(rows, "metric string, v double").repartition(3)
    # A zero margin makes the narrowest range miss the target rank on most inputs.
    cuts = exact_cuts(values, ["metric"], accuracy=10, margin=0.0)
    assert "percentile" not in cuts._jdf.queryExecution().optimizedPlan().toString()
    got = {(r.metric, r.k): r.cut for r in cuts.collect()}
    for key, vs in data.items():
        for k, p in enumerate((0.25, 0.5, 0.75)):
            assert got[(key, k)] == brute(vs, p), (key, p)

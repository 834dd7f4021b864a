"""The repurchase forecast against what customers did afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from basketscore import jobs
from basketscore.catalog import read_table
from basketscore.plans.forecast import repurchase_forecast
from tests.records import golden_log, log_frame, value_of

AS_OF = dt.date(2024, 7, 27)


def test_forecast_beats_one_chance_for_everybody(spark, sf001):
    found = {row.customer_id: row.probability for row in jobs.repurchase_forecast(spark, sf001).collect()}
    lines = jobs.line_items_table(spark, sf001).where("customer_id is not null")
    early = read_table(spark, sf001, "txn_log").where(F.col("timestamp") < F.lit(dt.datetime(2024, 7, 27, tzinfo=dt.timezone.utc)))
    known = lines.join(early.select("partition", "offset"), ["partition", "offset"], "left_semi").select("customer_id").distinct()
    assert found.keys() == {row.customer_id for row in known.collect()}
    assert all(0 <= probability <= 1 for probability in found.values())
    soon = lines.where(F.col("purchase_date").between(AS_OF, AS_OF + dt.timedelta(days=29)))
    buyers = {row.customer_id for row in soon.select("customer_id").distinct().collect()}
    share = len(buyers & found.keys()) / len(found)
    error = sum((probability - (customer in buyers)) ** 2 for customer, probability in found.items()) / len(found)
    assert error <= 0.85 * share * (1 - share), (error, share * (1 - share))


def test_later_records_change_nothing(spark, sf0001):
    log = read_table(spark, sf0001, "txn_log")
    early = log.where(F.col("timestamp") < F.lit(dt.datetime(2024, 7, 27, tzinfo=dt.timezone.utc)))
    whole, known = (sorted(map(tuple, repurchase_forecast(df, AS_OF).select("customer_id", F.round("probability", 6)).collect())) for df in (log, early))
    assert whole == known


def test_a_log_without_history(spark):
    log = log_frame(spark, [("1", value_of("a", "07/30/2024", [(1.0, 1)])), ("2", value_of("b", "x", [(1.0, 1)]))], dt.datetime(2024, 7, 26, tzinfo=dt.timezone.utc))
    assert {row.customer_id: row.probability for row in repurchase_forecast(log, AS_OF).collect()} == {"a": 1.0, "b": 0.0}
    assert repurchase_forecast(golden_log(spark, [1]), AS_OF).count() == 0

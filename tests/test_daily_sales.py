"""The daily sales stream over made-up records that come late, twice and damaged."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

from basketscore.sources.log import read_log_stream
from basketscore.streaming.daily_sales import daily_sales, update_daily_sales
from tests.records import GOLDEN, log_frame, value_of

AUGUST_16 = dt.date(2024, 8, 16)


def _golden(spark, ids):
    return log_frame(spark, [(str(r[0]), value_of(*r[1:])) for r in GOLDEN if r[0] in ids])


def _totals(spark, checkpoint):
    return {row.purchase_date: tuple(row[1:]) for row in daily_sales(spark, checkpoint).collect()}


def test_batches_and_restarts_give_the_totals_of_the_whole_log(spark, tmp_dir):
    topic, checkpoint = os.path.join(tmp_dir, "topic"), os.path.join(tmp_dir, "checkpoint")
    _golden(spark, range(1, 4)).write.parquet(topic)
    update_daily_sales(read_log_stream(spark, topic), checkpoint)
    assert _totals(spark, checkpoint)[AUGUST_16] == (1, 3, 1, Decimal("53.50"))

    # The same buyer comes back on the day, with another one, a record without a date and one without an amount.
    again = [("20", value_of("c2", "8/16/2024", [(1.0, 1)])), ("21", value_of("c3", "08/16/2024", [(2.0, 1)])), ("22", None)]
    again += [("23", value_of("c9", "02/30/2024", [(None, 1), (None, 2)])), ("24", value_of(None, "08/16/2024", [(5.0, 1)])), ("25", "{broken")]
    log_frame(spark, again).write.mode("append").parquet(topic)
    update_daily_sales(read_log_stream(spark, topic), checkpoint)
    expected = _totals(spark, checkpoint)
    assert expected[AUGUST_16] == (4, 6, 2, Decimal("61.50"))
    assert expected[None] == (1, 2, 1, None)

    # A run that was lost after storing its batch, before Spark noted that the batch is done.
    for name in glob.glob(os.path.join(checkpoint, "commits", "*1*")) + glob.glob(os.path.join(checkpoint, "commits", ".1*")):
        os.remove(name)
    update_daily_sales(read_log_stream(spark, topic), checkpoint)
    update_daily_sales(read_log_stream(spark, topic), checkpoint)
    assert _totals(spark, checkpoint) == expected

"""Stream runs and appends after lost checkpoints and interrupted writes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketscore.catalog import path_exists, table_path
from basketscore.sinks.results import ResultTable
from basketscore.sources.log import read_log_stream
from basketscore.streaming.jobs import drain_and_score, drain_with_state


@pytest.fixture()
def topic(spark, sf0001, tmp_dir):
    path = os.path.join(tmp_dir, "topic")
    spark.read.parquet(table_path(sf0001, "txn_log")).write.parquet(path)
    return path


def test_emptied_checkpoint_path_stores_another_snapshot(spark, topic, tmp_dir):
    results = ResultTable(path=os.path.join(tmp_dir, "results"))
    checkpoint = os.path.join(tmp_dir, "checkpoint")
    drain_and_score(read_log_stream(spark, topic), results, checkpoint)
    once = results.read(spark).count()
    os.rename(checkpoint, checkpoint + "-lost")
    drain_and_score(read_log_stream(spark, topic), results, checkpoint)
    assert results.read(spark).count() == 2 * once > 0


def test_new_checkpoint_builds_the_state_anew(spark, topic, tmp_dir):
    results = ResultTable(path=os.path.join(tmp_dir, "results"))
    for run in ("first", "second"):
        drain_with_state(read_log_stream(spark, topic), results, os.path.join(tmp_dir, run))
    copies = results.read(spark).groupBy("customer_id", "total_price", "RFM_score").count()
    assert copies.where(F.col("count") % 2 != 0).count() == 0 and copies.count() > 0


def test_append_replaces_what_an_interrupted_one_left(spark, topic, tmp_dir):
    source = ResultTable(path=os.path.join(tmp_dir, "source"))
    drain_and_score(read_log_stream(spark, topic), source, os.path.join(tmp_dir, "checkpoint"))
    scored = source.read_typed(spark)
    table = ResultTable(path=os.path.join(tmp_dir, "table"))
    table.append(scored, batch_key="day")
    os.rename(os.path.join(tmp_dir, "table", "batch=day", "_SUCCESS"), os.path.join(tmp_dir, "moved"))
    table.append(scored, batch_key="day")
    assert table.read(spark).count() == scored.count()


def test_unknown_file_system_raises(spark):
    with pytest.raises(Exception, match="nosuch"):
        path_exists(spark, "nosuch://host/table")

"""Result table, score files, topic, customer state, feed source and daily run."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from basketscore.plans.rfm import rfm
from basketscore.sinks.files import read_scores, write_scores
from basketscore.sinks.results import ResultTable
from basketscore.sources.log import read_log, read_log_stream
from tests.records import golden_log, log_frame, value_of


def test_result_table_created_then_ids_continue(spark, tmp_dir):
    table = ResultTable(path=os.path.join(tmp_dir, "results"))
    first = table.append(rfm(golden_log(spark, range(1, 11))))
    ids = sorted(r.transaction_id for r in first.collect())
    assert ids == list(range(1, 9))
    second = table.append(rfm(golden_log(spark, [1, 3])))
    assert sorted(r.transaction_id for r in second.collect()) == [9, 10]
    stored = {r.customer_id: r for r in first.collect()}
    assert stored["c7"].total_price == "2.02" and stored["c7"].purchase_date == "2023-08-26 00:00:00"
    assert stored["c1"].RFM_score == "444"
    assert table.read(spark).count() == 10


def test_score_folders_replace_a_retried_batch_only(spark, tmp_dir):
    root = os.path.join(tmp_dir, "scores")
    scores = rfm(golden_log(spark, range(1, 11)))
    write_scores(scores, root, "r1", 0)
    write_scores(scores, root, "r1", 1)
    write_scores(scores.limit(2), root, "r1", 0)
    out = read_scores(spark, root)
    counts = {(r.run_id, r.batch_id): r["count"] for r in out.groupBy("run_id", "batch_id").count().collect()}
    assert counts == {("r1", 0): 2, ("r1", 1): 8}


def _fetches(spark, bodies):
    rows = [(i, "file://feed", dt.datetime(2024, 8, 25, tzinfo=dt.timezone.utc), status, body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "fetch_id long, endpoint string, fetched_at timestamp, http_status int, body string")


def test_archive_rerun_appends_nothing(spark, tmp_dir):
    from basketscore.sinks.tables import append_archive

    path = os.path.join(tmp_dir, "archive")
    log = golden_log(spark, range(1, 16))
    first = append_archive(spark, log, path)
    assert first.count() == 14  # every object record; the broken value is not archived
    assert append_archive(spark, log, path).count() == 0
    more = append_archive(spark, golden_log(spark, [1, 2]).unionByName(log_frame(spark, [("99", value_of("z", "1/2/2024", []))])), path)
    assert [(r.product, r.customer_id, r.purchase_date) for r in more.collect()] == [("[]", "z", "1/2/2024")]


def test_quarantine_and_lines_tables(spark, tmp_dir):
    from basketscore.sinks.tables import write_line_items, write_quarantine

    log = golden_log(spark, range(1, 16))
    write_quarantine(log, os.path.join(tmp_dir, "q"))
    write_line_items(log, os.path.join(tmp_dir, "lines"))
    reasons = sorted(r.reason for r in spark.read.parquet(os.path.join(tmp_dir, "q")).collect())
    assert reasons == ["no_items", "not_object"]
    assert spark.read.parquet(os.path.join(tmp_dir, "lines")).count() == 22


def test_stream_read_equals_batch_read(spark, sf001, tmp_dir):
    from basketscore.sources.log import decode_records

    path = os.path.join(sf001, "txn_log.parquet")
    stream = decode_records(read_log_stream(spark, path))
    out = os.path.join(tmp_dir, "streamed")
    q = (stream.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", os.path.join(tmp_dir, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = spark.read.parquet(out)
    batch = decode_records(read_log(spark, path))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_json_files_flatten_keeps_transaction_id(spark, tmp_dir):
    from basketscore.sources.json_files import flatten_file_items, json_scan

    # A made-up feed file: one array per line.
    path = os.path.join(tmp_dir, "feed.json")
    with open(path, "w") as fh:
        fh.write(json.dumps([
            {"transaction_id": 1, "customer_id": "c1", "purchase_date": "08/01/2024",
             "product": [{"name": "a", "price": 1.5, "quantity": 2}, {"name": "b", "price": 2.0, "quantity": 1}]},
            {"transaction_id": 2, "customer_id": "c2", "purchase_date": "08/02/2024", "product": []},
        ]) + "\n")
    rows = sorted((r.transaction_id, r.name, r.customer_id) for r in flatten_file_items(json_scan(spark, path)).collect())
    assert rows == [(1, "a", "c1"), (1, "b", "c1")]


def test_replayed_batch_is_stored_once(spark, tmp_dir):
    table = ResultTable(path=os.path.join(tmp_dir, "results"))
    scores = rfm(golden_log(spark, range(1, 11)))
    first = sorted(r.transaction_id for r in table.append(scores, batch_key="q-0").collect())
    again = sorted(r.transaction_id for r in table.append(scores, batch_key="q-0").collect())
    assert first == again == list(range(1, 9))
    assert table.read(spark).count() == 8
    table.append(scores, batch_key="q-1")
    assert table.read(spark).count() == 16


def test_stream_with_state_scores_whole_history(spark, tmp_dir):
    from basketscore.streaming.jobs import drain_with_state

    topic = os.path.join(tmp_dir, "topic")
    checkpoint = os.path.join(tmp_dir, "ckpt")
    results = ResultTable(path=os.path.join(tmp_dir, "results"))
    golden_log(spark, [1, 3, 4, 5]).write.parquet(topic)
    assert drain_with_state(read_log_stream(spark, topic), results, checkpoint) == [0]
    golden_log(spark, [2, 6, 7, 8, 9, 10]).write.mode("append").parquet(topic)
    assert drain_with_state(read_log_stream(spark, topic), results, checkpoint) == [1]
    second = results.read(spark).where(F.col("transaction_id") > 4)
    expected = {r.customer_id: r.RFM_score for r in rfm(golden_log(spark, range(1, 11))).collect()}
    assert {r.customer_id: r.RFM_score for r in second.collect()} == expected
    assert drain_with_state(read_log_stream(spark, topic), results, checkpoint) == []


def test_next_ids_follow_the_largest_complete_batch(spark, tmp_dir):
    table = ResultTable(path=os.path.join(tmp_dir, "results"))
    scores = rfm(golden_log(spark, range(1, 11)))
    table.append(scores, batch_key="a")
    table.append(scores, batch_key="b")
    assert sorted(r.transaction_id for r in table.append(scores, batch_key="c").collect()) == list(range(17, 25))
    # As if the append of batch c had been interrupted.
    os.rename(os.path.join(tmp_dir, "results", "batch=c", "_SUCCESS"), os.path.join(tmp_dir, "moved"))
    assert sorted(r.transaction_id for r in table.append(scores, batch_key="d").collect()) == list(range(17, 25))
    assert table.read(spark).count() == 24


def test_retried_scores_replace_their_batch_only(spark, tmp_dir):
    root = os.path.join(tmp_dir, "scores")
    scores = spark.createDataFrame([("a", 1), ("b", 2)], "customer_id string, score int")
    for run_id, batch in (("007", 0), ("007", 1), ("r:1", 0)):
        write_scores(scores, root, run_id, batch)
    write_scores(scores.where("false"), root, "007", 0)
    assert sorted(tuple(r) for r in read_scores(spark, root).collect()) == [
        ("007", 1, "a", 1), ("007", 1, "b", 2), ("r:1", 0, "a", 1), ("r:1", 0, "b", 2)
    ]

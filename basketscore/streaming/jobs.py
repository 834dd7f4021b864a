"""Streaming scoring of the transaction topic.

The stream is read from its earliest offset and every trigger drains what is available
(``availableNow``), with no per-trigger limit: splitting the records over several
micro-batches would change each batch's cut points. Each micro-batch is scored on its
own in ``foreachBatch`` by the same plan the batch jobs use, then appended to the
result table.

Two ways to run it, matching how the job is deployed:

* :func:`drain_and_score` with a kept checkpoint: a rerun reads only records that
  arrived since the last run (:func:`stream_resume`).
* With a new checkpoint for every run, each run rescores the whole retained log and
  appends a full snapshot (:func:`stream_snapshot`).
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from basketscore.catalog import checkpoint_dir, stored
from basketscore.functions.dates import DEFAULT_AS_OF
from basketscore.operators.scoring import rfm_result
from basketscore.operators.transactions import line_items
from basketscore.plans.rfm import rfm_from_lines, score_metrics
from basketscore.sinks.files import write_scores
from basketscore.sinks.results import ResultTable
from basketscore.sinks.tables import write_quarantine
from basketscore.streaming.customer_state import state_metrics, update_customer_state


def score_batch(records: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """RFM scores of one micro-batch, keeping the exact ``total`` for storage."""
    return rfm_from_lines(line_items(records, keep=()), as_of, keep=("total",))


def _query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the query when its checkpoint was new.

    It names the query's batches: the same after a restart, so a replayed batch is stored
    once, and another one when the checkpoint was emptied and batch ids begin at 0 again.
    """
    return json.loads(spark.read.text(os.path.join(checkpoint, "metadata")).first()[0])["id"]


def drain_and_score(
    stream: DataFrame,
    results: ResultTable,
    checkpoint: str,
    as_of: dt.date = DEFAULT_AS_OF,
    query_name: str | None = None,
    quarantine_path: str | None = None,
) -> list[int]:
    """Score everything available on ``stream`` and append it to ``results``, then stop.

    Records that yield no line are appended to ``quarantine_path`` when it is given;
    they never stop the job. Returns the ids of the micro-batches that were scored (none
    when nothing new had arrived since the checkpoint).
    """
    seen: list[int] = []

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        if quarantine_path:
            write_quarantine(batch, quarantine_path)
        results.append(score_batch(batch, as_of), batch_key=f"{_query_id(batch.sparkSession, checkpoint)}-{batch_id}")
        seen.append(batch_id)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    writer.start().awaitTermination()
    return seen


def drain_to_files(
    stream: DataFrame, root: str, run_id: str, checkpoint: str, as_of: dt.date = DEFAULT_AS_OF
) -> list[int]:
    """Score everything available and write each micro-batch to its own
    ``run_id``/``batch_id`` folder; a retried batch replaces its folder."""
    seen: list[int] = []

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        scores = score_batch(batch, as_of).drop("total")
        write_scores(scores, root, run_id, batch_id)
        seen.append(batch_id)

    stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()
    return seen


def fresh_checkpoint(spark: SparkSession, label: str) -> str:
    """A new checkpoint folder below the session's shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")


def stream_resume(stream: DataFrame, results: ResultTable, checkpoint: str, as_of: dt.date = DEFAULT_AS_OF) -> list[int]:
    """Rerun with a kept checkpoint: only records that arrived since the last run."""
    return drain_and_score(stream, results, checkpoint, as_of)


def stream_snapshot(spark: SparkSession, stream: DataFrame, results: ResultTable, as_of: dt.date = DEFAULT_AS_OF) -> list[int]:
    """Run without a surviving checkpoint: rescore the whole retained log."""
    return drain_and_score(stream, results, fresh_checkpoint(spark, "snapshot"), as_of)


def drain_with_state(stream: DataFrame, results: ResultTable, checkpoint: str, as_of: dt.date = DEFAULT_AS_OF) -> list[int]:
    """Score the whole history without replaying the log.

    Each micro-batch updates the running state of its customers (``streaming.customer_state``), and the state of all
    customers is scored and appended. Every run thus appends a full snapshot while reading
    only new records. After a lost checkpoint the log is read from its start, and the state
    is built anew with it.
    """
    seen: list[int] = []

    def each(state: DataFrame, batch_id: int) -> None:
        scored = rfm_result(score_metrics(state_metrics(stored(state, "customers"), as_of)), keep=("total",))
        results.append(scored, batch_key=f"{_query_id(state.sparkSession, checkpoint)}-{batch_id}")
        seen.append(batch_id)

    update_customer_state(stream, checkpoint, each)
    return seen

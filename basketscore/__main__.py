"""Command line: the daily run, a batch scoring run and a streaming run.

    python -m basketscore daily  --urls URL[,URL...] --topic DIR --results DIR [--quarantine DIR]
    python -m basketscore score  --topic DIR --results DIR
    python -m basketscore stream --topic DIR --results DIR --checkpoint DIR [--whole-history] [--quarantine DIR]

``--bootstrap-servers`` switches the topic from a folder to Kafka, and ``--results-url`` in
place of ``--results`` the result table from a folder to a database. The session comes
from ``spark-submit`` (master, memory and ``spark.checkpoint.dir`` are set there).
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from basketscore.functions.dates import DEFAULT_AS_OF
from basketscore.plans.pipeline import Topic, daily_run
from basketscore.sinks.results import ResultTable
from basketscore.sources.feed import fetch_feed
from basketscore.sources.log import read_log_stream
from basketscore.streaming.jobs import drain_and_score, drain_with_state, score_batch


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="basketscore")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("daily", "score", "stream"):
        s = sub.add_parser(name)
        s.add_argument("--topic", help="file-backed topic folder")
        s.add_argument("--bootstrap-servers", help="Kafka brokers; the topic is then a Kafka topic")
        s.add_argument("--topic-name", default="shop.transactions")
        store = s.add_mutually_exclusive_group(required=True)
        store.add_argument("--results", help="result table folder")
        store.add_argument("--results-url", help="JDBC URL of the database with the result table")
        s.add_argument("--results-table", default="rfm_table", help="table in that database")
        s.add_argument("--as-of", type=dt.date.fromisoformat, default=DEFAULT_AS_OF)
        if name == "daily":
            s.add_argument("--urls", required=True, help="comma-separated feed URLs")
            s.add_argument("--quarantine", help="folder for quarantined fetches and elements")
        if name == "stream":
            s.add_argument("--checkpoint", required=True, help="checkpoint folder kept between runs")
            s.add_argument("--whole-history", action="store_true", help="score all records ever read, from running state, reading only new ones")
            s.add_argument("--quarantine", help="folder for records that yield no line")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"basketscore-{args.command}").getOrCreate()
    topic = Topic(path=args.topic, bootstrap_servers=args.bootstrap_servers, name=args.topic_name)
    results = ResultTable(path=args.results, url=args.results_url, table=args.results_table)
    if args.command == "daily":
        fetches = fetch_feed(spark, args.urls.split(","))
        outcome = daily_run(spark, fetches, topic, results, args.quarantine, args.as_of)
        print(f"appended {outcome.scores.count()} scored customers")
    elif args.command == "score":
        appended = results.append(score_batch(topic.read(spark), args.as_of))
        print(f"appended {appended.count()} scored customers")
    else:
        stream = read_log_stream(spark, args.topic, bootstrap_servers=args.bootstrap_servers, topic=args.topic_name)
        if args.whole_history:
            batches = drain_with_state(stream, results, args.checkpoint, args.as_of)
        else:
            batches = drain_and_score(stream, results, args.checkpoint, args.as_of, quarantine_path=args.quarantine)
        print(f"scored micro-batches {batches}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

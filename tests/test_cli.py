"""Command-line arguments of the daily, score and stream runs."""

from __future__ import annotations

import datetime as dt

import pytest

from basketscore.__main__ import _parser


def test_daily_arguments():
    args = _parser().parse_args(["daily", "--urls", "file:///feed/a.json,file:///feed/b.json", "--topic", "/t", "--results", "/r", "--quarantine", "/q"])
    assert args.command == "daily" and args.urls.split(",")[1] == "file:///feed/b.json"
    assert args.as_of == dt.date(2024, 8, 26) and args.topic_name == "shop.transactions"


def test_stream_arguments():
    args = _parser().parse_args(["stream", "--topic", "/t", "--results", "/r", "--checkpoint", "/c", "--whole-history", "--as-of", "2025-01-31"])
    assert (args.checkpoint, args.whole_history, args.as_of) == ("/c", True, dt.date(2025, 1, 31))


def test_missing_required_arguments():
    with pytest.raises(SystemExit):
        _parser().parse_args(["stream", "--topic", "/t", "--results", "/r"])
    with pytest.raises(SystemExit):
        _parser().parse_args(["daily", "--topic", "/t", "--results", "/r"])


def test_results_go_to_a_folder_or_a_database():
    args = _parser().parse_args(["score", "--topic", "/t", "--results-url", "jdbc:x:y", "--results-table", "scores"])
    assert (args.results, args.results_url, args.results_table) == (None, "jdbc:x:y", "scores")
    with pytest.raises(SystemExit):
        _parser().parse_args(["score", "--topic", "/t", "--results", "/r", "--results-url", "jdbc:x:y"])

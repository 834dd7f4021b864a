"""Arrival lag buckets and customer-id spellings on small made-up logs."""

from __future__ import annotations

import datetime as dt
import json

from basketscore.operators.quality import arrival_lag, customer_id_variants
from tests.records import log_frame


def _value(customer, date):
    return json.dumps({"customer_id": customer, "purchase_date": date, "product": [{"name": "a", "price": 1.0, "quantity": 1}]})


def test_lag_buckets(spark):
    # Made-up records, all arriving on 2024-08-01 (UTC).
    values = [("1", _value("a", "08/01/2024")), ("2", _value("a", "07/30/2024")), ("3", _value("a", "08/05/2024")),
              ("4", _value("a", "06/01/2023")), ("5", _value("a", "02/30/2024")), ("6", "{broken")]
    log = log_frame(spark, values, start=dt.datetime(2024, 8, 1, 0, 0, tzinfo=dt.timezone.utc))
    got = {r.lag: (r.records, r.min_days, r.max_days) for r in arrival_lag(log).collect()}
    assert got == {"same_day": (1, 0, 0), "1-3_days": (1, 2, 2), "future": (1, -4, -4),
                   "over_a_year": (1, 427, 427), "no_date": (2, None, None)}


def test_customer_id_spellings(spark):
    # Made-up customer ids written in several ways.
    raw = [
        '{"customer_id": 123, "product": []}',
        '{"customer_id": "123", "product": []}',
        '{"customer_id": " 0123", "product": []}',
        '{"customer_id": "abc", "product": []}',
        '{"customer_id": " abc ", "product": []}',
        '{"customer_id": "77", "product": []}',
        '{"product": []}',
    ]
    log = log_frame(spark, [(str(i), v) for i, v in enumerate(raw)])
    got = {r.customer: (list(r.variants), r.records) for r in customer_id_variants(log).collect()}
    assert got == {"123": ([" 0123", "123"], 3), "abc": ([" abc ", "abc"], 2)}

"""Parser and rounding cases of the two-step JSON read, dates and cents."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketscore.functions.dates import parse_purchase_date
from basketscore.functions.json import items_json, parse_items
from basketscore.functions.money import line_amount
from basketscore.operators.archive import new_transactions
from basketscore.operators.audit import log_quarantine
from basketscore.operators.metrics import monetary_unrounded
from basketscore.operators.transactions import line_items, parse_transactions
from tests.records import log_frame

# Made-up record values for the test, several of them deliberately malformed.
VALUES = {
    "number_customer": '{"customer_id": 7, "purchase_date": "08/05/2024", "product": [{"name": "a", "price": 1.5, "quantity": 2}]}',
    "extra_field": '{"customer_id": "c", "channel": "web", "product": [{"name": "a", "price": 1, "quantity": 1}]}',
    "lone_object": '{"customer_id": "c", "product": {"name": "a", "price": 2.5, "quantity": 1}}',
    "string_array": '{"customer_id": "c", "product": "[{\\"name\\": \\"a\\", \\"price\\": 2.5, \\"quantity\\": 3}]"}',
    "empty": '{"customer_id": "c", "product": []}',
    "null_item": '{"customer_id": "c", "product": [null]}',
    "string_price": '{"customer_id": "c", "product": [{"name": "a", "price": "1.5", "quantity": 2}, {"name": "b", "price": 4, "quantity": 1}]}',
    "float_quantity": '{"customer_id": "c", "product": [{"name": "a", "price": 1.0, "quantity": 2.0}]}',
    "broken": "{broken",
    "bare_null": "null",
    "array_value": '[{"customer_id": "c"}]',
    "no_product": '{"customer_id": "c"}',
    "numeric_date": '{"customer_id": "c", "purchase_date": 20240805, "product": [{"name": "a", "price": 1, "quantity": 1}]}',
}


@pytest.fixture(scope="module")
def log(spark):
    return log_frame(spark, [(k, v) for k, v in VALUES.items()] + [("null_value", None)], partitions=1)


def _by_key(df):
    return {r.key: r for r in df.collect()}


def test_transaction_fields(spark, log):
    tx = _by_key(parse_transactions(log).select(F.col("key").cast("string").alias("key"), "customer_id", "purchase_date", "product", "is_object"))
    assert tx["number_customer"].customer_id == "7"
    assert tx["numeric_date"].purchase_date is None
    for k in ("broken", "bare_null", "array_value", "null_value"):
        assert (tx[k].customer_id, tx[k].purchase_date, tx[k].product, tx[k].is_object) == (None, None, None, False)
    assert tx["string_array"].product.startswith("[")


def test_lines_per_case(spark, log):
    lines = line_items(log, keep=("key",)).withColumn("key", F.col("key").cast("string")).collect()
    per = {}
    for r in lines:
        per.setdefault(r.key, []).append(r)
    assert len(per["lone_object"]) == 1 and len(per["string_array"]) == 1 and per["string_array"][0].quantity == 3
    assert "empty" not in per and "broken" not in per and "no_product" not in per
    assert per["null_item"][0].name is None and per["null_item"][0].amount is None
    prices = sorted((r.name, r.price) for r in per["string_price"])
    assert prices == [("a", None), ("b", 4.0)]
    assert per["float_quantity"][0].quantity is None
    assert per["number_customer"][0].purchase_date == dt.date(2024, 8, 5)


def test_quarantine_reasons(spark, log):
    got = {r.key: r.reason for r in log_quarantine(log).collect()}
    assert got == {
        "empty": "no_items",
        "broken": "not_object",
        "bare_null": "not_object",
        "array_value": "not_object",
        "no_product": "no_items",
        "null_value": "null_value",
    }


@pytest.mark.parametrize(
    "text,expected",
    [
        ("08/05/2024", dt.date(2024, 8, 5)),
        ("8/5/2024", dt.date(2024, 8, 5)),
        ("05/08/2024", dt.date(2024, 5, 8)),
        ("02/29/2024", dt.date(2024, 2, 29)),
        ("02/30/2024", None),
        ("13/01/2024", None),
        ("2024-08-05", None),
        ("25/08/2024", None),
        ("", None),
        (" 08/05/2024", None),
        ("008/05/2024", None),
        ("08/05/24", None),
    ],
)
def test_purchase_dates(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_purchase_date(F.col("s")).alias("d")).first().d
    assert got == expected


@pytest.mark.parametrize(
    "price,quantity,expected",
    [(1.005, 1, "1.01"), (1.015, 1, "1.02"), (0.285, 1, "0.29"), (0.125, 1, "0.13"), (-0.125, 1, "-0.13"),
     (17.724999999999998, 1, "17.72"), (142.475, 3, "427.42"), (None, 1, None), (float("nan"), 1, None), (1e300, 1, None)],
)
def test_line_amounts(spark, price, quantity, expected):
    df = spark.createDataFrame([(price, quantity)], "p double, q int")
    got = df.select(line_amount(F.col("q"), F.col("p")).alias("a")).first().a
    assert got == (Decimal(expected) if expected is not None else None)


def test_items_json_is_canonical(spark):
    df = spark.createDataFrame([('[{"quantity": 1, "price": 3, "name": "a\\"b"}, null, {"name": "c", "price": 1e-5}]',), ("null",)], "p string")
    got = [r.j for r in df.select(items_json(parse_items(F.col("p"))).alias("j")).collect()]
    assert got == ['[{"name":"a\\"b","price":3.0,"quantity":1},null,{"name":"c","price":0.00001,"quantity":null}]', "null"]


def test_encoding_round_trip(spark):
    from basketscore.sources.log import decode_records, encode_records, kafka_options

    # Made-up transactions for the test.
    rows = spark.createDataFrame(
        [(1, "c1", "08/01/2024", '[{"name": "a", "price": 2.5, "quantity": 2}]'), (2, None, None, None)],
        "transaction_id long, customer_id string, purchase_date string, product string",
    )
    encoded = encode_records(rows.withColumn("product", F.from_json("product", "array<struct<name:string,price:double,quantity:int>>")))
    as_log = encoded.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    decoded = {r.key: r for r in decode_records(as_log).collect()}
    assert set(decoded) == {"1", "2"}
    back = {r.key: r for r in parse_transactions(as_log).select(F.col("key").cast("string").alias("key"), "customer_id", "purchase_date", "product").collect()}
    assert (back["1"].customer_id, back["1"].purchase_date) == ("c1", "08/01/2024")
    assert back["1"].product == '[{"name":"a","price":2.5,"quantity":2}]'
    assert (back["2"].customer_id, back["2"].purchase_date, back["2"].product) == (None, None, None)
    opts = kafka_options("b:9092", "shop.transactions", minPartitions=64)
    assert opts["subscribe"] == "shop.transactions" and opts["startingOffsets"] == "earliest" and opts["minPartitions"] == "64"


# Made-up record values: text that is not one whole JSON object.
NOT_WHOLE = ['{"customer_id": 1} tail', '{"customer_id": 1}{"customer_id": 2}', '{"customer_id": 1},{"customer_id": 2}', "{'customer_id': 1}", '{"customer_id": 1}]']


def test_text_around_an_object_is_refused(spark):
    log = log_frame(spark, [(str(i), v) for i, v in enumerate([*NOT_WHOLE, ' {"customer_id": " 1 "} '])], partitions=1)
    rows = _by_key(parse_transactions(log).select(F.col("key").cast("string").alias("key"), "customer_id", "is_object"))
    assert [rows[str(i)].is_object for i in range(len(NOT_WHOLE))] == [False] * len(NOT_WHOLE)
    assert rows[str(len(NOT_WHOLE))].customer_id == " 1 "


def test_one_bad_item_or_price_leaves_the_others(spark):
    # Made-up product lists with a wrong element and a price that is no number.
    df = spark.createDataFrame([('[5, {"name": "a", "price": 1}]',), ('[{"name": "b", "price": "NaN"}]',)], "product string")
    mixed, text_price = [[(x.name, x.price) for x in r[0]] for r in df.select(parse_items(F.col("product"))).collect()]
    assert mixed == [(None, None), ("a", 1.0)]
    assert text_price == [("b", None)]


def test_items_json_keeps_every_name_and_price(spark):
    # Made-up items with line separators in the name and prices in exponent form.
    items = [(name, price, 1) for name in ("a b\u0085", 'q"\\') for price in (1e-20, 1.2345678901234e-8, -1.5e-5, 1.25e10, 1e25, 123456789.125, 3.0)]
    df = spark.createDataFrame([(items,)], "items array<struct<name:string,price:double,quantity:int>>")
    text = df.select(items_json(F.col("items"))).first()[0]
    assert [(x["name"], x["price"], x["quantity"]) for x in json.loads(text)] == items
    assert "E" not in text and '"price":3.0' in text and '"price":0.00000000000000000001,' in text


def test_unreadable_archive_rows_hide_nothing(spark):
    log = log_frame(spark, [("a", '{"customer_id": "c", "purchase_date": "d"}')], partitions=1)
    # A made-up archive row whose product was cut off.
    archive = spark.createDataFrame([("[{broken", "c", "d")], "product string, customer_id string, purchase_date string")
    assert [tuple(r) for r in new_transactions(log, archive).collect()] == [("null", "c", "d")]
    stored = spark.createDataFrame([("null", "c", "d")], archive.schema)
    assert new_transactions(log, stored).isEmpty()


def test_very_large_products_count_in_unrounded_totals(spark):
    rows = [("a", 2, 1e21), ("a", 1, 1.5), ("b", 1, 0.25), ("c", None, 1.0), ("d", 1, 6e19), ("d", 1, 6e19), ("d", 2, 1e20)]
    rows += [("e", 1, 1e300), ("e", 1, 2.0), ("f", 3, 0.1), ("f", -3, 0.1), ("g", 1, 1e17), ("g", 1, 0.5), ("g", -1, 1e17)]
    lines = spark.createDataFrame(rows, "customer_id string, quantity int, price double").repartition(4)
    expected = {"a": 2e21 + 1.5, "b": 0.25, "c": None, "d": 3.2e20, "e": 1e300, "f": 0.0, "g": 0.5}
    assert {r.customer_id: r.total_price for r in monetary_unrounded(lines).collect()} == expected


def test_text_behind_a_product_is_refused(spark):
    # Made-up product texts: complete lists and objects, and the same with more text behind them.
    whole = ['[{"name": "a"}]', ' {"name": "a"} ', '[null, {"name": "a"}]', "[]"]
    broken = ['[{"name": "a"}] tail', '{"name": "a"} x', '{"name": "a"},{"name": "b"}', "[][]", '[{"name": "a"}],[]', '[{"name": "a"}', "5", "null", ""]
    df = spark.createDataFrame([(text,) for text in [*whole, *broken]], "product string")
    items = {r.product: r.items for r in df.select("product", parse_items(F.col("product")).alias("items")).collect()}
    assert [len(items[text]) for text in whole] == [1, 1, 2, 0]
    assert [items[text] for text in broken] == [None] * len(broken)

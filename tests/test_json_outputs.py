"""Jobs whose output carries JSON text, checked against plain-Python readings of the
same tables (values compared as parsed JSON)."""

from __future__ import annotations

import json
import math
import os
from collections import Counter

import pyarrow.parquet as pq

from basketscore import jobs


def _table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _loads(text):
    try:
        return True, json.loads(text)
    except (TypeError, ValueError):
        return False, None


def _accepted_bodies(root):
    for f in _table(root, "feed_fetches"):
        ok, body = _loads(f["body"])
        if f["http_status"] == 200 and ok and isinstance(body, list):
            yield f["fetch_id"], body


def _id_text(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return None


def test_feed_publish_matches_python(spark, sf001):
    expected = {}
    for fetch_id, body in _accepted_bodies(sf001):
        for i, el in enumerate(body):
            if isinstance(el, dict) and _id_text(el.get("transaction_id")) is not None:
                rest = {k: v for k, v in el.items() if k != "transaction_id"}
                expected[(fetch_id, i)] = (_id_text(el["transaction_id"]), rest)
    got = {(r.fetch_id, r.element_index): (r.key, json.loads(r.value)) for r in jobs.feed_publish(spark, sf001).collect()}
    assert got == expected


def test_feed_ingest_matches_python(spark, sf001):
    expected = {}
    for fetch_id, body in _accepted_bodies(sf001):
        for i, el in enumerate(body):
            if not isinstance(el, dict):
                continue
            date = el.get("purchase_date")
            product = el.get("product")
            expected[(fetch_id, i)] = (
                _id_text(el.get("transaction_id")),
                _id_text(el.get("customer_id")),
                date if isinstance(date, str) else None,
                product,
            )
    got = {}
    for r in jobs.feed_ingest(spark, sf001).collect():
        product = r.product
        if product is not None:
            ok, parsed = _loads(product)
            product = parsed if ok else product
        got[(r.fetch_id, r.element_index)] = (r.transaction_id, r.customer_id, r.purchase_date, product)
    for key, (tid, cid, date, product) in expected.items():
        g = got[key]
        assert g[:3] == (tid, cid, date), key
        if isinstance(product, str):
            ok, parsed = _loads(product)
            product = parsed if ok else product
        assert g[3] == product, key
    assert set(got) == set(expected)


def test_parse_transaction_matches_python(spark, sf001):
    got = {(r.partition, r.offset): r for r in jobs.parse_transaction(spark, sf001).collect()}
    checked = 0
    for rec in _table(sf001, "txn_log"):
        r = got[(rec["partition"], rec["offset"])]
        ok, v = _loads(rec["value"].decode("utf-8")) if rec["value"] is not None else (False, None)
        if not (ok and isinstance(v, dict)):
            assert (r.customer_id, r.purchase_date, r.product) == (None, None, None)
            continue
        cid = v.get("customer_id")
        assert r.customer_id == (cid if isinstance(cid, str) or cid is None else json.dumps(cid))
        date = v.get("purchase_date")
        assert r.purchase_date == (date if isinstance(date, str) else None)
        product = v.get("product")
        if product is None:
            assert r.product is None
        elif isinstance(product, str):
            assert r.product == product
        else:
            assert json.loads(r.product) == product
        checked += 1
    assert checked > 0


def test_orders_to_records_matches_python(spark, sf0001):
    parts = {p["p_partkey"]: p for p in _table(sf0001, "part")}
    items = {}
    for line in _table(sf0001, "lineitem"):
        part = parts.get(line["l_partkey"])
        if part is not None:
            items.setdefault(line["l_orderkey"], []).append(
                json.dumps({"name": part["p_name"], "price": part["p_retailprice"], "quantity": int(line["l_quantity"])}, sort_keys=True)
            )
    got = {r.key: json.loads(r.value) for r in jobs.orders_to_records(spark, sf0001).collect()}
    orders = _table(sf0001, "orders")
    assert len(got) == len(orders)
    for o in orders:
        v = got[str(o["o_orderkey"])]
        assert v["customer_id"] == (str(o["o_custkey"]) if o["o_custkey"] is not None else None)
        assert v["purchase_date"] == o["o_orderdate"].strftime("%m/%d/%Y")
        assert Counter(json.dumps(i, sort_keys=True) for i in v["product"]) == Counter(items.get(o["o_orderkey"], []))


def _canon_price(p):
    if p is None or isinstance(p, bool) or not isinstance(p, (int, float)):
        return None
    return float(p)


def _canon_qty(q):
    if isinstance(q, bool) or not isinstance(q, int) or not (-(2**31) <= q < 2**31):
        return None
    return q


def _items_of(product):
    if isinstance(product, str):
        ok, product = _loads(product)
        if not ok:
            return None
    if isinstance(product, dict):
        product = [product]
    if not isinstance(product, list):
        return None
    out = []
    for x in product:
        if x is None:
            out.append(None)
        elif isinstance(x, dict):
            name = x.get("name")
            out.append({"name": name if isinstance(name, str) else None, "price": _canon_price(x.get("price")),
                        "quantity": _canon_qty(x.get("quantity"))})
        else:
            return None
    return out


def test_transaction_archive_matches_python(spark, sf001):
    archived = set()
    for a in _table(sf001, "txn_archive"):
        archived.add((json.dumps(_items_of(a["product"])), a["customer_id"], a["purchase_date"]))
    expected = set()
    for rec in _table(sf001, "txn_log"):
        ok, v = _loads(rec["value"].decode("utf-8")) if rec["value"] is not None else (False, None)
        if not (ok and isinstance(v, dict)):
            continue
        cid = v.get("customer_id")
        cid = cid if isinstance(cid, str) or cid is None else json.dumps(cid)
        date = v.get("purchase_date")
        date = date if isinstance(date, str) else None
        triple = (json.dumps(_items_of(v.get("product"))), cid if cid is not None else "None", date if date is not None else "None")
        if triple not in archived:
            expected.add(triple)
    got = set()
    for r in jobs.transaction_archive(spark, sf001).collect():
        items = json.loads(r.product)
        for x in items or []:
            if x is not None and x["price"] is not None and not math.isnan(x["price"]):
                x["price"] = float(x["price"])
        got.add((json.dumps(items), r.customer_id, r.purchase_date))
    assert got == expected


def test_parse_items_matches_python(spark, sf001):
    got = {(r.partition, r.offset): r.items for r in jobs.parse_items(spark, sf001).collect()}
    for rec in _table(sf001, "txn_log"):
        ok, v = _loads(rec["value"].decode("utf-8")) if rec["value"] is not None else (False, None)
        product = v.get("product") if ok and isinstance(v, dict) else None
        if isinstance(product, str) or product is None:
            expected = _items_of(product) if product is not None else None
        else:
            expected = _items_of(json.dumps(product))
        items = got[(rec["partition"], rec["offset"])]
        actual = None if items is None else [None if x is None else {"name": x.name, "price": x.price, "quantity": x.quantity} for x in items]
        assert actual == expected, (rec["partition"], rec["offset"])

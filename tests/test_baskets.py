"""Products bought together and sales per segment, against plain counting on made-up baskets."""

from __future__ import annotations

import json
import random
from collections import Counter
from itertools import combinations

import pytest

from basketscore.operators.baskets import basket_blocks, bought_together
from basketscore.plans.segments import score_changes, segment_products
from tests.records import log_frame


def _value(names, customer="c1", date="08/01/2024") -> str:
    items = [None if name is None else {"name": name, "price": 1.5, "quantity": 2} for name in names]
    return json.dumps({"customer_id": customer, "purchase_date": date, "product": items}, ensure_ascii=False)


@pytest.mark.parametrize("block", [2, 3, 100])
def test_pairs_match_plain_counting(spark, block):
    rng = random.Random(block)
    long = "long name " * 50
    names = ["a", "A", " a", "b", "é", "é", "￮", "\U0001f600", long + "1", long + "2", None]
    baskets = [rng.choices(names, k=rng.randint(0, 12)) for _ in range(60)] + [["a"], ["only"], [None], []]
    log = log_frame(spark, [(str(i), _value(basket)) for i, basket in enumerate(baskets)] + [("x", None), ("y", "{broken")])

    sets = [set(basket) - {None} for basket in baskets]
    total = sum(1 for basket in sets if basket)
    single = Counter(name for basket in sets for name in basket)
    pairs = Counter(pair for basket in sets for pair in combinations(sorted(basket), 2))
    found = {(row.name_a, row.name_b): row for row in bought_together(log, block).collect()}
    assert {pair: row.baskets for pair, row in found.items()} == dict(pairs)
    for (a, b), row in found.items():
        assert row.confidence_ab == pytest.approx(row.baskets / single[a])
        assert row.confidence_ba == pytest.approx(row.baskets / single[b])
        assert row.lift == pytest.approx(row.baskets * total / (single[a] * single[b]))


def test_a_basket_of_thousands_of_names_is_dealt_over_tasks(spark):
    log = log_frame(spark, [("1", _value([f"n{i:04}" for i in range(3000)])), ("2", _value(["n0000", "n2999"]))])
    sizes = basket_blocks(log).rdd.mapPartitions(lambda rows: [sum(len(r.left) * len(r.right or r.left) for r in rows)]).collect()
    assert len([size for size in sizes if size]) >= 4 and max(sizes) < sum(sizes) / 2
    found = bought_together(log)
    assert found.count() == 3000 * 2999 // 2
    assert found.where("baskets = 2").select("name_a", "name_b", "confidence_ab", "lift").collect() == [("n0000", "n2999", 1.0, 1.0)]


def test_segment_sales_add_up_with_one_very_active_customer(spark):
    rng = random.Random(4)
    rows = [(f"c{i % 40}" if i % 3 else "big", [rng.choice(["a", "b", "c", None]) for _ in range(3)]) for i in range(300)]
    log = log_frame(spark, [(str(i), _value(names, customer)) for i, (customer, names) in enumerate(rows)] + [("n", _value(["a"], None))])
    found = segment_products(log).collect()
    assert sum(row.lines for row in found) == 900
    assert sum(row.customers for row in found) == len({(customer, name) for customer, names in rows for name in names})
    named = sum(name is not None for _, names in rows for name in names)
    assert sum(row.quantity or 0 for row in found) == 2 * named and sum(row.sales or 0 for row in found) == 3 * named
    assert all(row.quantity is None and row.sales is None for row in found if row.name is None)


def test_applying_score_changes_gives_the_new_codes(spark, sf0001):
    from basketscore import jobs

    old = {row.customer_id: row.RFM_score for row in jobs.latest_scores(spark, sf0001).collect()}
    new = {row.customer_id: row.RFM_score for row in jobs.rfm(spark, sf0001).collect()}
    for row in jobs.score_changes(spark, sf0001).collect():
        assert row.old_code == old.get(row.customer_id) and row.old_code != row.new_code
        old[row.customer_id] = row.new_code
    assert {customer: code for customer, code in old.items() if code} == new
    empty = score_changes(log_frame(spark, [("1", None)]), spark.read.parquet(f"{sf0001}/rfm_table.parquet").limit(0))
    assert empty.count() == 0

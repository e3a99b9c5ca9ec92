"""Boundary cases of pricing, promotions, baskets, payloads and tolerances.

All keys, names and amounts are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from martlet.plans import models as M
from martlet.plans import staging as S
from martlet.plans import validation as V
from tests import small_store
from tests.small_store import basket, payload

ORDER = ("O9", "2023-02-01 08:00:00 Z", "c9", 100, 0.5, 3.0, 2.5, basket(("A", 1)))


def lines_for(spark, logs, orders, promos=()):
    f = small_store.feeds(spark, logs=logs, orders=orders, promos=list(promos) or small_store.PROMOS[:0])
    history = M.dim_item_history(S.stg_item_logs(f.item_logs))
    return M.fct_purchases_items(S.stg_purchase_logs(f.purchase_logs), history,
                                 M.dim_promo(S.stg_promos(f.promotions)))


def test_order_at_the_log_time_gets_the_new_price(spark):
    logs = small_store.LOGS[:2]
    got = lines_for(spark, logs, [ORDER]).collect()
    assert [r["item_price_at_purchase"] for r in got] == [2.5]


def test_order_before_the_first_positive_price_keeps_the_order_only(spark):
    early = ("O0", "2022-12-31 23:59:59.999999 Z", "c9", 100, 0.5, 3.0, 2.0, basket(("A", 1)))
    f = small_store.feeds(spark, orders=[early])
    s = S.stg_purchase_logs(f.purchase_logs)
    history = M.dim_item_history(S.stg_item_logs(f.item_logs))
    promo = M.dim_promo(S.stg_promos(f.promotions))
    assert M.fct_purchases_items(s, history, promo).count() == 0
    assert M.fct_purchases(s, promo, M.dim_customer(s)).count() == 1


def test_payload_without_english_name_or_price(spark):
    no_en = json.dumps({"item_category": "Dips", "name": [{"lang": "de", "value": "x"}], "price_attributes": []})
    bad_price = payload("C", "n/a")
    quoted = payload("C", "1.25", weight_in_grams="150g")
    logs = [("X1", "C", "2023-01-01 00:00:00 Z", no_en), ("X2", "C", "2023-01-02 00:00:00 Z", bad_price),
            ("X3", "C", "2023-01-03 00:00:00 Z", quoted), ("X4", "C", "2023-01-04 00:00:00 Z", None)]
    h = {r["log_item_id"]: r for r in M.dim_item_history(
        S.stg_item_logs(small_store.feeds(spark, logs=logs).item_logs)).collect()}
    assert h["X1"]["item_name_en"] is None and h["X1"]["price_type"] == "missing"
    assert h["X2"]["price_type"] == "missing"
    assert h["X3"]["price_including_vat"] == 1.25 and h["X3"]["weight_in_grams"] is None
    assert h["X3"]["item_history_key"] == "C_20230103000000_1.25"
    assert h["X4"]["price_type"] == "missing" and h["X4"]["brand_name"] == "unknown_brand"


@pytest.mark.parametrize("order", [
    ("O8", "yesterday Z", "c8", 1, 0.5, 3.0, 1.0, basket(("A", 1))),
    ("O8", "2023-02-01 08:00:00 Z", "c8", 1, 0.5, 3.0, 1.0, basket(("A", "two"))),
])
def test_bad_order_time_or_count_fails(spark, order):
    with pytest.raises((PySparkException, Py4JJavaError)):
        lines_for(spark, small_store.LOGS, [order]).collect()


def test_overlapping_promotions(spark):
    order = ("O7", "2023-02-11 12:00:00 Z", "c7", 1, 0.5, 3.0, 1.0, basket(("A", 1)))
    differ = [(dt.date(2023, 2, 10), dt.date(2023, 2, 12), "A", "percent off", 20),
              (dt.date(2023, 2, 11), dt.date(2023, 2, 13), "A", "percent off", 30)]
    same = [(dt.date(2023, 2, 10), dt.date(2023, 2, 12), "A", "percent off", 20),
            (dt.date(2023, 2, 11), dt.date(2023, 2, 13), "A", "PERCENT OFF ", 20)]
    assert sorted(r["discount_in_percentage"] for r in lines_for(spark, small_store.LOGS, [order], differ).collect()) == [20, 30]
    assert [r["discount_in_percentage"] for r in lines_for(spark, small_store.LOGS, [order], same).collect()] == [20]


def test_item_repeated_in_a_basket(spark):
    order = ("O6", "2023-02-02 00:00:00 Z", "c6", 1, 0.5, 3.0, 1.0, basket(("B", 1), ("A", 1), ("A", 2)))
    got = lines_for(spark, small_store.LOGS, [order]).where("item_key = 'A'").collect()
    assert sorted(r["quantity"] for r in got) == [1, 2]
    assert {r["purchase_item_key"] for r in got} == {"O6_A"}
    f = small_store.feeds(spark, orders=[order])
    s = S.stg_purchase_logs(f.purchase_logs)
    fact = M.fct_purchases(s, M.dim_promo(S.stg_promos(f.promotions)), M.dim_customer(s)).first()
    assert fact["items_in_basket"] == "A,B" and fact["total_items_in_basket"] == 4


def test_quoted_counts_and_odd_baskets(spark):
    orders = [("Q1", "2023-02-02 00:00:00 Z", "c", 1, 0.5, 3.0, 1.0, '[{"item_count": "2", "item_key": "A"}]'),
              ("Q2", "2023-02-02 00:00:00 Z", "c", 1, 0.5, 3.0, 1.0, '[ ]'),
              ("Q3", "2023-02-02 00:00:00 Z", "c", 1, 0.5, 3.0, 1.0, None),
              ("Q4", "2023-02-02 00:00:00 Z", "c", 1, 0.5, 3.0, 1.0, '{"item_count": 1, "item_key": "A"}'),
              ("Q5", "2023-02-02 00:00:00 Z", "c", 1, 0.5, 3.0, 1.0, '[\n  {\n    "item_count": 1,\n    "item_key": "B"\n  }\n]')]
    got = {r["purchase_key"]: r["quantity"] for r in lines_for(spark, small_store.LOGS, orders).collect()}
    assert got == {"Q1": 2, "Q5": 1}


def test_two_logs_in_one_second_with_one_price_share_a_key(spark):
    logs = [("K1", "A", "2023-01-01 08:00:00.100 Z", payload("A", 2.0)),
            ("K2", "A", "2023-01-01 08:00:00.900 Z", payload("A", 2.0))]
    h = M.dim_item_history(S.stg_item_logs(small_store.feeds(spark, logs=logs).item_logs))
    assert [r["occurrences"] for r in V.history_key_collisions(h).collect()] == [2]


def test_exactly_five_cents_is_not_a_mismatch(spark):
    orders = [("E1", "2023-01-15 10:00:00 Z", "c1", 1000, 0.5, 3.0, 2.05, basket(("A", 1))),
              ("E2", "2023-01-15 10:00:00 Z", "c1", 1000, 0.5, 3.0, 2.06, basket(("A", 1)))]
    f = small_store.feeds(spark, orders=orders)
    s = S.stg_purchase_logs(f.purchase_logs)
    promo = M.dim_promo(S.stg_promos(f.promotions))
    history = M.dim_item_history(S.stg_item_logs(f.item_logs))
    orders_f = M.fct_purchases(s, promo, M.dim_customer(s))
    lines = M.fct_purchases_items(s, history, promo)
    assert V.reconcile_gross(orders_f, lines).first()[0] == 1
    assert [r["purchase_key"] for r in V.reconcile_discounted(orders_f, lines, promo).collect()] == ["E2"]


def test_versions_of_one_order_have_their_own_promotion_flag(spark):
    """One key, one time, two baskets: only the one with the promoted item is flagged."""
    first = ("O9", "2023-02-10 10:00:00 Z", "c1", 1000, 0.5, 3.0, 2.0, basket(("A", 1)))
    f = small_store.feeds(spark, orders=[first, (*first[:7], basket(("B", 1)))])
    orders = S.stg_purchase_logs(f.purchase_logs)
    fact = M.fct_purchases(orders, M.dim_promo(f.promotions, M.DEFAULT_AS_OF), M.dim_customer(orders))
    assert {r["items_in_basket"]: r["is_promo_order"] for r in fact.collect()} == {"A": True, "B": False}

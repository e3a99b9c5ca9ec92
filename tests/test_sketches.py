"""Approximate and mining operators checked against exact answers."""

import math
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from martlet.plans import analyses as A
from martlet.plans.staging import stg_purchase_logs
from martlet.sources.raw import BOTH, RawFeeds


def test_approx_distinct_customers_within_bounds(spark, data_root):
    orders = stg_purchase_logs(RawFeeds.load(spark, f"{data_root}/sf0.1", BOTH).purchase_logs)
    approx = A.approx_daily_distinct_customers(orders)
    exact = orders.groupBy(F.to_date("time_order_received_utc").alias("order_date")).agg(
        F.count_distinct("customer_key").alias("exact"), F.count("*").alias("n"))
    for r in approx.join(exact, "order_date").collect():
        assert r["orders"] == r["n"]
        if r["exact"] < 100:
            assert r["approx_customers"] == r["exact"]
        else:
            assert abs(r["approx_customers"] - r["exact"]) <= 0.05 * r["exact"]


def test_quantiles_rank_error(spark, data_root):
    orders = stg_purchase_logs(RawFeeds.load(spark, f"{data_root}/sf0.01").purchase_logs)
    q = {r["order_month"]: r for r in A.basket_value_quantiles(orders).collect()}
    values = {}
    for r in orders.where("total_basket_value IS NOT NULL").select(
            F.date_format("time_order_received_utc", "yyyy-MM").alias("m"), "total_basket_value").collect():
        values.setdefault(r["m"], []).append(r["total_basket_value"])
    assert set(q) == set(values)
    for month, vals in values.items():
        n = len(vals)
        assert q[month]["orders"] == n
        for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            at_most = sum(v <= q[month][name] for v in vals)
            assert abs(at_most - share * n) <= 0.01 * n + 1, (month, name)


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(1)
    items = "abcdefg"
    lines = []
    for o in range(400):
        size = rng.choice([1, 2, 3, 4])
        basket = rng.sample(items[: rng.choice([3, 5, 7])], min(size, 3)) + (["a"] if rng.random() < 0.3 else [])
        lines += [(f"o{o}", k) for k in basket]
    df = spark.createDataFrame(lines, "purchase_key string, item_key string")
    got = {r["itemset"]: (r["size"], r["support_orders"]) for r in A.frequent_itemsets(df, 0.05).collect()}
    baskets = {}
    for o, k in lines:
        baskets.setdefault(o, set()).add(k)
    min_count = math.ceil(0.05 * len(baskets))
    support = Counter()
    for b in baskets.values():
        for size in range(2, len(b) + 1):
            for combo in combinations(sorted(b), size):
                support[combo] += 1
    want = {",".join(c): (len(c), n) for c, n in support.items() if n >= min_count}
    assert got == want

"""Pricing analyses, retention and repair against plain Python on a made-up store."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from martlet import jobs
from tests.small_store import basket, feeds, payload, write_feeds

DAY = dt.timedelta(days=1)


def stamp(t):
    return t.strftime("%Y-%m-%d %H:%M:%S Z")


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    """Made-up logs, promotions and orders; item X is never logged, C never priced, B priced late."""
    pick = random.Random(3)
    start = dt.datetime(2023, 1, 1)
    logs = [(f"L{i:03}", item, stamp(start + DAY * pick.randint(20 * (item == "B"), 80)),
             payload(item, 0 if item == "C" else pick.choice([None, 0, 1.5, 1.5, 2.25]))) for i, item in enumerate("AAAAAAAABBBBBC")]
    promos = [((start + DAY * a).date(), (start + DAY * (a + n)).date(), item, "sale", d)
              for item in "ABC" for a, n, d in [(pick.randint(0, 80), pick.randint(0, 15), pick.choice([10, 20])) for _ in range(5)]]

    def orders(keys, shift=0):
        return [(f"O{k}", stamp(start + DAY * pick.randint(0, 90) + dt.timedelta(hours=pick.randint(0, 23))), f"c{pick.randint(0, 15)}",
                 1, 0.5, 3.0, 5.0 + shift, basket(*((pick.choice(["A", "A", "B", "C", "X", None]), pick.choice([1, 2, 3]))
                                                    for _ in range(pick.randint(0, 4))))) for k in keys]
    first = orders(range(120))
    folder = write_feeds(spark, str(tmp_path_factory.mktemp("store")), feeds(spark, logs, promos, first),
                         feeds(spark, logs[:2], promos[:1], [(*first[0][:6], 9.0, first[0][7]), *orders(range(120, 150))]))
    table = {n: getattr(jobs, n)(spark, folder).collect() for n in
             ("dim_item_history", "fct_purchases", "fct_purchases_items", "explode_basket", "stg_purchase_logs")}
    return folder, table, promos


def price_at(history, item, t):
    found = [((r.valid_from_utc, r.log_item_id, r.price_including_vat), r.price_including_vat) for r in history
             if r.item_key == item and (r.price_including_vat or 0) > 0 and r.valid_from_utc <= t]
    return max(found)[1] if found else None


def entries_of(table):
    times = {r.purchase_key: r.time_order_received_utc for r in table["fct_purchases"]}
    return [(r.purchase_key, r.item_key, r.item_count, times[r.purchase_key]) for r in table["explode_basket"]]


def test_unpriced_entries_and_discount_cost(spark, world):
    folder, table, promos = world
    history, with_lines = table["dim_item_history"], {r.purchase_key for r in table["fct_purchases_items"]}
    missing, months = defaultdict(list), defaultdict(lambda: [0.0, 0.0])
    for key, item, n, t in entries_of(table):
        price = price_at(history, item, t)
        if price is None:
            missing[item].append((key, n))
            continue
        running = [d for a, b, i, _, d in promos if i == item and a <= t.date() < b]
        months[t.strftime("%Y-%m"), item][0] += n * price
        months[t.strftime("%Y-%m"), item][1] += n * price * min(running, default=0) / 100
    got = {r.item_key: r for r in jobs.unpriced_sales_audit(spark, folder).collect()}
    assert set(got) == set(missing) >= {None, "B", "C", "X"}
    for item, found in missing.items():
        r, keys = got[item], {k for k, _ in found}
        assert r.reason == {"C": "never_priced", "X": "unknown_item", None: "unknown_item"}.get(item, "not_yet_priced")
        assert (r.unpriced_entries, r.unpriced_units, r.affected_orders) == (len(found), sum(n for _, n in found), len(keys))
        assert r.orders_without_lines == len(keys - with_lines)
    category = {"A": "Chocolate", "B": "Crisps"}
    cost = {(r.order_month, r.category): r for r in jobs.category_discount_cost(spark, folder).collect()}
    assert set(cost) == {(m, category[i]) for m, i in months}
    for (m, i), (listed, given) in months.items():
        r = cost[m, category[i]]
        assert (r.list_revenue, r.discount_given, r.net_revenue) == pytest.approx((listed, given, listed - given), abs=0.006)
        assert r.discount_share == pytest.approx(given / listed, abs=0.0006)


def test_price_periods_and_their_sales(spark, world):
    folder, table, _ = world
    history, entries = table["dim_item_history"], entries_of(table)
    times = [r.time_order_received_utc for r in table["fct_purchases"]]
    want = {}
    for item in "ABC":
        changes = []
        for t in sorted({r.valid_from_utc for r in history if r.item_key == item}):
            price = price_at(history, item, t)
            if price is not None and (not changes or changes[-1][1] != price):
                changes.append((t, price))
        for i, (t, price) in enumerate(changes):
            end = changes[i + 1][0] if i + 1 < len(changes) else None
            days = (min(end or max(times), max(times)) - max(t, min(times))) / DAY
            sold = sum(n for _, k, n, at in entries if k == item and t <= at and (end is None or at < end))
            if days > 0:
                want[item, t] = (end, price, changes[i - 1][1] if i else None, pytest.approx(days), sold, pytest.approx(sold / days))
    assert {tuple(r[:2]): tuple(r[2:]) for r in jobs.price_period_sales(spark, folder).collect()} == want


def test_promotion_effect(spark, world):
    folder, table, promos = world
    history, lines = table["dim_item_history"], table["fct_purchases_items"]
    days = {r.time_order_received_utc.date() for r in table["fct_purchases"]}
    promoted, plain = defaultdict(set), defaultdict(set)
    for item in "AB":
        first = min(r.valid_from_utc for r in history if r.item_key == item and (r.price_including_vat or 0) > 0).date()
        for day in (x for x in days if x >= first):
            running = {d for a, b, i, _, d in promos if i == item and a <= day < b}
            for d in running:
                promoted[d].add((item, day))
            if not running:
                plain[item].add(day)
    got = {r.discount_in_percentage: r for r in jobs.promo_effect_by_discount(spark, folder).collect()}
    assert set(got) == set(promoted)
    for d, found in promoted.items():
        items, r = {i for i, _ in found}, got[d]
        assert (r.promo_item_days, r.base_item_days) == (len(found), sum(len(plain[i]) for i in items))
        assert r.promo_units == sum(x.quantity for x in lines if x.discount_in_percentage == d)
        assert r.base_units == sum(x.quantity for x in lines if x.item_key in items and not x.was_on_promo)
        assert r.lift == pytest.approx(r.promo_units / r.promo_item_days / (r.base_units / r.base_item_days))


def test_cohorts_return(spark, world):
    folder, table, _ = world
    months = defaultdict(set)
    for r in table["stg_purchase_logs"]:
        months[r.customer_key].add(r.time_order_received_utc.month)
    want = defaultdict(int)
    for found in months.values():
        for m in found:
            want[min(found), m - min(found)] += 1
    got = {(r.first_purchase_month.month, r.months_since_first): r for r in jobs.cohort_retention(spark, folder).collect()}
    assert {k: r.active_customers for k, r in got.items()} == want
    assert all(r.retention_rate == r.active_customers / want[m, 0] for (m, _), r in got.items())


def test_repair_brings_in_late_and_resent_orders(spark, world):
    folder, _, _ = world
    rows = jobs.mart_repair(spark, folder).collect()
    assert sum(r.orders_after for r in rows) == 150 > sum(r.orders_before for r in rows)
    kept = {r.purchase_key: r.total_basket_value for f in ("", "_next")
            for r in spark.read.parquet(f"{folder}/purchase_logs{f}.parquet").collect()}
    assert sum(r.recorded_after for r in rows) == pytest.approx(sum(kept.values())) and kept["O0"] == 9.0

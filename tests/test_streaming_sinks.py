"""Streaming sinks: a replayed micro-batch changes nothing, re-sent orders
replace earlier versions, and late item logs never override newer ones.

All keys and amounts are made up for the tests.
"""

import datetime as dt
import os
import tempfile
from pathlib import Path

from martlet.streaming import items as item_stream
from martlet.streaming import orders as order_stream
from tests import small_store

ORDER_COLUMNS = "time_order_received_utc timestamp, purchase_key string, customer_key string, " \
                "delivery_distance_line_meters long, service_fee double, courier_base_fee double, " \
                "total_basket_value double, item_basket_description string, _arrived timestamp, _file string"


def order_batch(spark, rows, arrived):
    return spark.createDataFrame([(*r, arrived, f"file-{arrived.isoformat()}") for r in rows], ORDER_COLUMNS)


def test_order_sink_replay_and_resend(spark):
    store = tempfile.mkdtemp(prefix="sink-", dir="/tmp")
    t1, t2 = dt.datetime(2023, 5, 1, 10), dt.datetime(2023, 5, 2, 11)
    first = order_batch(spark, [(t1, "A", "c", 1, 0.5, 3.0, 10.0, "[]"), (t2, "B", "c", 1, 0.5, 3.0, 5.0, "[]")],
                        dt.datetime(2024, 1, 1))
    for _ in range(2):  # the same micro-batch applied twice, as after a restart
        order_stream.apply_batch(store, first, 0)
    resent = order_batch(spark, [(t1, "A", "c", 1, 0.5, 3.0, 12.5, "[]")], dt.datetime(2024, 1, 2))
    order_stream.apply_batch(store, resent, 1)
    orders = {r["purchase_key"]: r["total_basket_value"] for r in order_stream.staged_orders(spark, store).collect()}
    assert orders == {"A": 12.5, "B": 5.0}
    daily = {r["order_date"]: (r["orders"], r["total_basket_value"]) for r in order_stream.daily_orders(spark, store).collect()}
    assert daily == {dt.date(2023, 5, 1): (1, 12.5), dt.date(2023, 5, 2): (1, 5.0)}


def test_an_order_sent_again_for_another_day_counts_once(spark):
    """Order A moves twice, an older version of B lands late, and no day keeps a stale count."""
    store = tempfile.mkdtemp(prefix="sink-", dir="/tmp")
    days = [dt.datetime(2023, 5, d, 10) for d in range(1, 5)]

    def row(key, day, total):
        return days[day], key, "c", 1, 0.5, 3.0, total, "[]"

    batches = [([row("A", 0, 1.0), row("B", 3, 2.0), row("C", 1, 4.0)], 2), ([row("A", 1, 8.0)], 3),
               ([row("B", 2, 16.0)], 1), ([row("C", 1, 5.0)], 4), ([row("A", 0, 32.0)], 5)]
    for i, (rows, arrived) in enumerate(batches):
        for _ in range(2):  # every batch is replayed
            order_stream.apply_batch(store, order_batch(spark, rows, dt.datetime(2024, 1, arrived)), i)
    daily = {r.order_date.day: (r.orders, r.total_basket_value) for r in order_stream.daily_orders(spark, store).collect()}
    assert daily == {1: (1, 32.0), 2: (1, 5.0), 4: (1, 2.0)}
    assert sorted(r.purchase_key for r in order_stream.staged_orders(spark, store).collect()) == ["A", "B", "C"]
    assert len(list(Path(store).rglob("part-*"))) <= 2 * len(batches)


def test_item_sink_ignores_late_older_logs(spark):
    store = tempfile.mkdtemp(prefix="sink-items-", dir="/tmp")
    f = small_store.feeds(spark)
    logs = item_stream.stg_item_logs(f.item_logs)
    newest = logs.where("log_item_id IN ('L3', 'L4', 'L5')")
    older = logs.where("log_item_id IN ('L1', 'L2')")
    item_stream.apply_batch(store, newest, 0)
    item_stream.apply_batch(store, older, 1)
    item_stream.apply_batch(store, older, 1)  # replayed
    got = {r["item_key"]: (r["current_price_including_vat"], r["last_seen_in_logs_utc"])
           for r in item_stream.current_items(spark, store).collect()}
    assert got["A"] == (2.5, dt.datetime(2023, 3, 1, 8))
    assert got["B"][0] == 1.0 and got["C"][0] is None


RAW_COLUMNS = "purchase_key string, time_order_received_utc string, customer_key string, delivery_distance_line_meters long, " \
              "service_fee double, courier_base_fee double, total_basket_value double, item_basket_description string"


def _land(spark, landing, name, rows, age_days):
    """Land made-up orders (key, time, total) as one file with the given age."""
    frame = spark.createDataFrame([(k, t, "c", 1, 0.5, 3.0, v, "[]") for k, t, v in rows], RAW_COLUMNS)
    frame.coalesce(1).write.parquet(f"{landing}/{name}")
    file = next(Path(landing, name).glob("part-*.parquet"))
    when = dt.datetime(2024, 3, 1).timestamp() - age_days * 86400
    os.utime(file, (when, when))


def _run(spark, root, name, files=None):
    order_stream.run_order_stream(spark, f"{root}/landing/*", f"{root}/{name}", f"{root}/{name}-progress", files).awaitTermination()
    return {r.purchase_key: r.total_basket_value for r in order_stream.staged_orders(spark, f"{root}/{name}").collect()}


def test_order_stream_takes_old_files_and_does_not_depend_on_batches(spark):
    root = tempfile.mkdtemp(prefix="orders-", dir="/tmp")
    _land(spark, f"{root}/landing", "a", [("K0", "2023-05-01 10:00:00 Z", 1.0), ("K1", "2023-05-02 10:00:00 Z", 12.5)], age_days=1)
    assert _run(spark, root, "many", files=1) == {"K0": 1.0, "K1": 12.5}
    stored = {f: f.stat().st_mtime_ns for f in Path(root, "many", order_stream.ORDERS).rglob("part-*")}
    _land(spark, f"{root}/landing", "b", [("K1", "2023-05-02 10:00:00 Z", 10.0), ("K2", "2023-05-03 10:00:00 Z", 2.0)], age_days=40)
    _land(spark, f"{root}/landing", "c", [("K0", "2023-05-01 10:00:00 Z", 3.0)], age_days=0)
    expected = {"K0": 3.0, "K1": 12.5, "K2": 2.0}
    assert _run(spark, root, "many", files=1) == expected
    assert _run(spark, root, "one") == expected
    # Orders sent again are appended; what was stored stays as it is.
    assert all(f.stat().st_mtime_ns == when for f, when in stored.items())
    for name in ("many", "one"):
        daily = {str(r.order_date): (r.orders, r.total_basket_value) for r in order_stream.daily_orders(spark, f"{root}/{name}").collect()}
        assert daily == {"2023-05-01": (1, 3.0), "2023-05-02": (1, 12.5), "2023-05-03": (1, 2.0)}


def test_order_stream_without_files_is_empty(spark):
    root = tempfile.mkdtemp(prefix="orders-", dir="/tmp")
    assert order_stream.staged_orders(spark, root).count() == order_stream.daily_orders(spark, root).count() == 0

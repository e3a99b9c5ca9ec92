"""Two-delivery loads: watermarks, insert-only dimensions, frozen report days,
schema changes, and restarting a stopped load.

All keys, names and amounts are made up for the tests.
"""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from martlet.operators.incremental import logs_after, merge_by_key, merge_with_schema_sync, sync_columns
from martlet.plans.staging import stg_purchase_logs
from martlet.sources.raw import PURCHASE_LOGS_SCHEMA, RawFeeds
from martlet.sources.tables import Mart
from tests import small_store
from tests.small_store import basket, payload

SECOND_LOGS = [
    # A price change after everything loaded so far.
    ("L6", "A", "2023-03-10 08:00:00 Z", payload("A", 3.00)),
    # A late log, older than the stored maximum: never loads.
    ("L0", "B", "2022-12-15 08:00:00 Z", payload("B", 0.90)),
    # A new item.
    ("L7", "D", "2023-03-10 09:00:00 Z", payload("A", 4.00).replace("Chocolate", "Gum")),
]
SECOND_ORDERS = [
    # More of the last loaded day (2023-03-06) after the stored maximum time.
    ("O6", "2023-03-06 18:00:00 Z", "c3", 1000, 0.5, 3.0, 2.0, basket(("B", 2))),
    # A late order: skipped.
    ("O7", "2023-02-20 10:00:00 Z", "c4", 1000, 0.5, 3.0, 2.5, basket(("A", 1))),
    # A new day.
    ("O8", "2023-03-11 10:00:00 Z", "c1", 1000, 0.5, 3.0, 7.0, basket(("A", 1), ("D", 1))),
]
SECOND_PROMOS = [(dt.date(2023, 3, 11), dt.date(2023, 3, 12), "D", " Percent Off", 10)]


# The first delivery, with the last order's basket holding one priced item so
# that its day (2023-03-06) is stored in the reports.
FIRST_ORDERS = small_store.ORDERS[:4] + [
    ("O5", "2023-03-06 10:00:00 Z", "c3", 1000, 0.50, 3.00, 1.00, basket(("B", 1)))]


def both(spark):
    first = small_store.feeds(spark, orders=FIRST_ORDERS)
    second = small_store.feeds(spark, logs=SECOND_LOGS, promos=SECOND_PROMOS, orders=SECOND_ORDERS)
    return first, RawFeeds(first.item_logs.unionByName(second.item_logs),
                           first.promotions.unionByName(second.promotions),
                           first.purchase_logs.unionByName(second.purchase_logs))


def test_merge_by_key_replaces_and_inserts(spark):
    t = spark.createDataFrame([("a", 1), ("b", 2), ("n", None)], "v string, k int")
    d = spark.createDataFrame([("B", 2), ("C", 3), ("N", None)], "v string, k int")
    merged = merge_by_key(t, d, "k")
    assert merged.columns == ["v", "k"]
    assert sorted(merged.collect(), key=str) == sorted(
        [("a", 1), ("B", 2), ("C", 3), ("n", None), ("N", None)], key=str)


def test_schema_sync(spark):
    t = spark.createDataFrame([(1, "a", 10)], "k int, v string, gone int")
    d = spark.createDataFrame([(2, 2.5, "new")], "k int, v double, added string")
    assert sync_columns(t, d).schema == d.schema
    merged = merge_with_schema_sync(t, d, "k")
    assert merged.columns == ["k", "v", "added"]
    assert sorted(merged.collect(), key=str) == sorted([(1, None, None), (2, 2.5, "new")], key=str)


def _files(mart, name):
    return {(r[0], r[1]) for r in mart.read(name).select("_metadata.file_path", "_metadata.file_modification_time").distinct().collect()}


def test_the_load_mark_reaches_the_raw_scan(spark, tmp_path):
    """Times with every number of fraction digits; only those after the mark stay, and the scan skips older text."""
    texts = ["2023-03-14 12:43:39.9 Z", "2023-03-14 12:43:40 Z", "2023-03-14 12:43:40.3 Z", "2023-03-14 12:43:40.31 Z",
             "2023-03-14 12:43:40.3171Z", "2023-03-14 12:43:40.31712 Z", "2023-03-14 12:43:40.317123 Z", "2023-03-15 00:00:00 Z"]
    rows = [(f"O{i}", t, "c", 1, 0.0, 0.0, 0.0, None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, PURCHASE_LOGS_SCHEMA).write.parquet(str(tmp_path / "orders"))
    raw = spark.read.parquet(str(tmp_path / "orders"))
    mark = 1_678_797_820_310_000  # 2023-03-14 12:43:40.31
    new = logs_after(raw, stg_purchase_logs, "time_order_received_utc", mark)
    assert {r["purchase_key"] for r in new.collect()} == {"O4", "O5", "O6", "O7"}
    assert "GreaterThanOrEqual(time_order_received_utc,2023-03-14 12:43" in new.select("purchase_key")._jdf.queryExecution().toString()
    assert logs_after(raw, stg_purchase_logs, "time_order_received_utc", None).count() == len(texts)


def test_writing_a_table_adds_no_shuffle(spark):
    mart = Mart(spark, f"test_{uuid.uuid4().hex}")
    rows = mart._with_month("fct_purchases", spark.range(3).select(F.timestamp_seconds("id").alias("time_order_received_utc")))
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()

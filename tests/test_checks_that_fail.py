"""Data tests and counts on small made-up tables with known faults."""

import datetime as dt
import os
import uuid

import pytest

from martlet.functions.parsing import utc_time
from martlet.plans import quality as Q
from martlet.plans import validation as V


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def parents(spark):
    return spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "key string")


@pytest.fixture(scope="module")
def children(spark):
    return spark.createDataFrame([("a", "odd"), ("x", "zero"), ("x", "odd"), (None, None)], "key string, price_type string")


def test_repeated_keys_are_reported(parents):
    assert rows(Q.check_unique({"p": parents}, [("p", "key")])) == [("p", "key", "a", 2)]


def test_unaccepted_values_are_reported(children):
    assert rows(Q.check_accepted_values(children)) == [("odd", 2)]


def test_orphans_are_reported(parents, children):
    assert rows(Q.check_relationship({"p": parents, "c": children}, [("c", "key", "p", "key")])) == [("c", "key", "x", 2)]


def test_sizes_and_cardinalities(parents, children):
    assert {tuple(r)[-1] for r in V.row_counts({"p": parents, "c": children}).collect()} == {5, 4}
    assert 2 in tuple(V.distinct_counts([("p", parents, "key")]).first())
    repeated = V.duplicate_keys([("p", parents, "key")]).collect()
    assert any("a" in tuple(r) and 2 in tuple(r) for r in repeated) and not any("b" in tuple(r) for r in repeated)


def test_only_full_utc_times_parse(spark):
    def parse(text):
        return spark.createDataFrame([(text,)], "t string").select(utc_time("t", "time")).first()[0]
    assert parse("2023-03-14 12:43:40 Z") == dt.datetime(2023, 3, 14, 12, 43, 40)
    assert parse("2023-03-14 12:43:40.317 Z").microsecond == 317000
    for digits in range(1, 7):
        assert parse(f"2023-03-14 12:43:40.{'317001'[:digits]} Z").microsecond == int("317001"[:digits].ljust(6, "0"))
    assert parse(None) is None
    for text in ("12:43:40 Z", "2023", "2023-03-14", "2023-02-30 00:00:00 Z", ""):
        with pytest.raises(Exception, match="unparseable"):
            parse(text)


def test_item_versions_are_traced_to_the_catalog(spark):
    t = [dt.datetime(2023, 1, d) for d in (1, 2, 3)]
    history = spark.createDataFrame(
        [("i", "1", t[0], t[1], "{}", "c", 2.0, "positive"), ("i", "2", t[1], t[2], "{}", "c", 3.0, "positive"),
         ("i", "3", t[2], None, "{}", "c", None, "missing"), ("j", "4", t[0], None, "{}", "c", 0.0, "zero")],
        "item_key string, log_item_id string, valid_from_utc timestamp, valid_to_utc timestamp, payload_json string, "
        "category string, price_including_vat double, price_type string")
    items = spark.createDataFrame([("i", 3.0), ("j", None)], "item_key string, current_price_including_vat double")
    traced = V.item_trace(history, items).select("log_item_id", "is_latest_log", "is_catalog_price", "catalog_price")
    assert rows(traced) == [("1", False, False, 3.0), ("2", False, True, 3.0), ("3", True, False, 3.0), ("4", True, False, None)]
    assert rows(V.item_trace(history, items, ["j", "unknown"]).select("item_key")) == [("j",)]

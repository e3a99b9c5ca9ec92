"""The three raw feeds of the store, read with declared schemas.

Each feed arrives as a first delivery ``<feed>`` and later deliveries such as
``<feed>_next`` that are loaded on top of it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ITEM_LOGS_SCHEMA = T.StructType([
    T.StructField("log_item_id", T.StringType()),
    T.StructField("item_key", T.StringType()),
    T.StructField("time_log_created_utc", T.StringType()),
    T.StructField("payload_json", T.StringType()),
])

PROMOTIONS_SCHEMA = T.StructType([
    T.StructField("promo_start_date", T.DateType()),
    T.StructField("promo_end_date", T.DateType()),
    T.StructField("item_key", T.StringType()),
    T.StructField("promo_type", T.StringType()),
    T.StructField("discount_in_percentage", T.LongType()),
])

PURCHASE_LOGS_SCHEMA = T.StructType([
    T.StructField("purchase_key", T.StringType()),
    T.StructField("time_order_received_utc", T.StringType()),
    T.StructField("customer_key", T.StringType()),
    T.StructField("delivery_distance_line_meters", T.LongType()),
    T.StructField("service_fee", T.DoubleType()),
    T.StructField("courier_base_fee", T.DoubleType()),
    T.StructField("total_basket_value", T.DoubleType()),
    T.StructField("item_basket_description", T.StringType()),
])

SCHEMAS = {
    "item_logs": ITEM_LOGS_SCHEMA,
    "promotions": PROMOTIONS_SCHEMA,
    "purchase_logs": PURCHASE_LOGS_SCHEMA,
}

FEEDS = tuple(SCHEMAS)
FIRST = ("",)
BOTH = ("", "_next")


def read_source(spark: SparkSession, name: str, paths: str | Sequence[str],
                fmt: str = "parquet") -> DataFrame:
    """Scan one raw feed (one or more files) with its declared schema."""
    schema = SCHEMAS[name]
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.schema(schema).format(fmt).load(paths)


def delivery_paths(source_dir: str, feed: str, deliveries: Sequence[str] = FIRST) -> list[str]:
    return [f"{source_dir.rstrip('/')}/{feed}{suffix}.parquet" for suffix in deliveries]


@dataclass(frozen=True)
class RawFeeds:
    """The three raw feeds as DataFrames (one or several deliveries appended)."""

    item_logs: DataFrame
    promotions: DataFrame
    purchase_logs: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, source_dir: str,
             deliveries: Sequence[str] = FIRST) -> "RawFeeds":
        return cls(*(read_source(spark, feed, delivery_paths(source_dir, feed, deliveries))
                     for feed in FEEDS))

"""Streaming order staging with upserts by order key, and daily order totals.

Each micro-batch is appended with its rows' place in the order of arrival,
sorted by order day into a few files whose statistics tell the days. Reading
picks the row of each order that arrived last, so the result does not depend on
how the stream was cut into batches. The totals of the days in the batch, and
only those, are computed again from these days' rows and appended; the latest
of a day counts. Late rows are applied, never dropped. An order sent again for
another day leaves a note in its old one, so that it counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martlet.functions.exact import micros, round_micros
from martlet.operators.lookups import HASH_BYTES, lookup
from martlet.operators.temporal import latest_per_key, latest_per_rare_key
from martlet.plans.staging import stg_purchase_logs
from martlet.session import configure
from martlet.sources.raw import PURCHASE_LOGS_SCHEMA
from martlet.streaming.batches import landed_files, store_batch, stored_rows

ORDERS = "orders"
DAILY = "daily_orders"

STAGED_ORDER_SCHEMA = T.StructType([
    T.StructField("time_order_received_utc", T.TimestampType()),
    T.StructField("purchase_key", T.StringType()),
    T.StructField("customer_key", T.StringType()),
    T.StructField("delivery_distance_line_meters", T.LongType()),
    T.StructField("service_fee", T.DoubleType()),
    T.StructField("courier_base_fee", T.DoubleType()),
    T.StructField("total_basket_value", T.DoubleType()),
    T.StructField("item_basket_description", T.StringType()),
])

DAILY_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("orders", T.LongType()),
    T.StructField("total_basket_value", T.DoubleType()),
    T.StructField("batch", T.LongType()),
])

STAGED_COLUMNS = [f.name for f in STAGED_ORDER_SCHEMA.fields]

ARRIVAL_SCHEMA = T.StructType([
    *STAGED_ORDER_SCHEMA.fields,
    T.StructField("_arrived", T.TimestampType()),
    T.StructField("_file", T.StringType()),
    T.StructField("_row", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("_moved", T.BooleanType()),
    T.StructField("batch", T.LongType()),
])

# Later files beat earlier ones; within a file any fixed order will do.
ARRIVAL_ORDER = ("_arrived", "_file", "_row")


def order_log_stream(spark: SparkSession, landing_path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw order files as they land, with an explicit schema and arrival order."""
    reader = landed_files(spark, PURCHASE_LOGS_SCHEMA, max_files_per_trigger)
    raw = reader.parquet(landing_path).select(
        "*", F.col("_metadata.file_modification_time").alias("_arrived"),
        F.col("_metadata.file_path").alias("_file"))
    return stg_purchase_logs(raw, keep=("_arrived", "_file"))


def daily_totals(orders: DataFrame) -> DataFrame:
    """Orders and recorded basket value per UTC day."""
    return orders.groupBy(F.to_date("time_order_received_utc").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        round_micros(F.sum(micros("total_basket_value")), 2).alias("total_basket_value"))


def _versions_of_repeated(earlier: DataFrame, arriving: DataFrame) -> DataFrame:
    """All versions of the arriving orders that have more than one. Only hashes of the keys are compared to find these."""
    earlier, arriving = (df.withColumn("_hash", F.xxhash64("purchase_key")) for df in (earlier, arriving))
    counted = arriving.groupBy("_hash").count()
    known = earlier.select("_hash").join(lookup(counted.select("_hash"), HASH_BYTES), "_hash", "left_semi")
    repeated = lookup(counted.where("count > 1").select("_hash").union(known).distinct(), HASH_BYTES)
    return earlier.unionByName(arriving).join(repeated, "_hash", "left_semi").drop("_hash")


def _moved_orders(versions: DataFrame) -> DataFrame:
    """A note for each day that has a version of an order whose latest version is of another day."""
    newest = latest_per_key(versions, "purchase_key", F.struct(*ARRIVAL_ORDER), ["order_date", *ARRIVAL_ORDER], prefix="_newest_")
    days = versions.select("purchase_key", "order_date").distinct().join(newest, "purchase_key").where("order_date <> _newest_order_date")
    return days.select("purchase_key", "order_date", *(F.col(f"_newest_{c}").alias(c) for c in ARRIVAL_ORDER), F.lit(True).alias("_moved"))


def apply_batch(store_root: str, batch: DataFrame, batch_id: int) -> None:
    """Append one micro-batch and the new totals of its days."""
    spark, orders = batch.sparkSession, f"{store_root}/{ORDERS}"
    dated = (batch.withColumn("_row", F.xxhash64(*STAGED_COLUMNS)).withColumn("order_date", F.to_date("time_order_received_utc"))
             .withColumn("_moved", F.lit(False)))
    place = ["purchase_key", "order_date", *ARRIVAL_ORDER]
    earlier = stored_rows(spark, orders, ARRIVAL_SCHEMA).where((F.col("batch") != batch_id) & ~F.col("_moved")).select(*place)
    versions = _versions_of_repeated(earlier, dated.select(*place))
    added = store_batch(orders, dated.unionByName(_moved_orders(versions), allowMissingColumns=True), batch_id, "order_date")
    days = [r.order_date for r in added.select("order_date").distinct().collect()]
    touched = stored_rows(spark, orders, ARRIVAL_SCHEMA).where(F.col("order_date").isin(days))
    latest = latest_per_rare_key(touched, ["order_date", "purchase_key"], F.struct(*ARRIVAL_ORDER), ["total_basket_value", "_moved"])
    totals = latest.groupBy("order_date").agg(
        F.count_if(~F.col("_moved")).alias("orders"),
        round_micros(F.sum(F.when(~F.col("_moved"), micros("total_basket_value"))), 2).alias("total_basket_value"))
    store_batch(f"{store_root}/{DAILY}", totals, batch_id, "order_date")


def run_order_stream(spark: SparkSession, landing_path: str, store_root: str,
                     checkpoint_path: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Process every order file landed so far, then stop (restartable)."""
    configure(spark)
    stream = order_log_stream(spark, landing_path, max_files_per_trigger)
    return (stream.writeStream
            .foreachBatch(lambda df, batch_id: apply_batch(store_root, df, batch_id))
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start())


def staged_orders(spark: SparkSession, store_root: str) -> DataFrame:
    """One row per order: the version that arrived last."""
    rows = stored_rows(spark, f"{store_root}/{ORDERS}", ARRIVAL_SCHEMA).where(~F.col("_moved"))
    values = [c for c in STAGED_COLUMNS if c != "purchase_key"]
    return latest_per_rare_key(rows, "purchase_key", F.struct(*ARRIVAL_ORDER), values).select(*STAGED_COLUMNS)


def daily_orders(spark: SparkSession, store_root: str) -> DataFrame:
    """Orders and recorded basket value per UTC day: the latest totals of each day that has orders."""
    totals = stored_rows(spark, f"{store_root}/{DAILY}", DAILY_SCHEMA)
    return latest_per_key(totals, "order_date", F.col("batch"), ["orders", "total_basket_value"]).where("orders > 0")

"""The current item catalog maintained from the streaming item change log.

The catalog is a per-item maximum in version order (latest attributes) and a
per-item maximum over positive prices (latest positive price). Both are
associative, so each micro-batch is reduced to its own candidates and these are
appended; reading folds them, whatever order the logs arrived in. A late log
that is older than a stored one loses the comparison and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlet.plans.models import ITEM_COLUMNS, item_versions, version_rank
from martlet.plans.staging import stg_item_logs
from martlet.session import configure
from martlet.sources.raw import ITEM_LOGS_SCHEMA
from martlet.streaming.batches import landed_files, store_batch

CANDIDATES = "item_candidates"


def item_log_stream(spark: SparkSession, landing_path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    reader = landed_files(spark, ITEM_LOGS_SCHEMA, max_files_per_trigger)
    return stg_item_logs(reader.parquet(landing_path))


def _fold(rows: DataFrame) -> DataFrame:
    """Per item, the best attribute and positive-price candidates with their ranks."""
    return rows.groupBy("item_key").agg(
        F.max_by("attrs", "attrs_rank").alias("attrs"),
        F.max("attrs_rank").alias("attrs_rank"),
        F.max_by("price", "price_rank").alias("price"),
        F.max("price_rank").alias("price_rank"))


def batch_candidates(logs: DataFrame) -> DataFrame:
    v = item_versions(logs)
    rank = version_rank()
    positive = F.col("price_including_vat") > 0
    rows = v.select(
        "item_key",
        F.struct("brand_name", "category", "item_name_en", "weight_in_grams", "valid_from_utc").alias("attrs"),
        rank.alias("attrs_rank"),
        F.when(positive, F.struct("price_including_vat", "valid_from_utc")).alias("price"),
        F.when(positive, rank).alias("price_rank"))
    return _fold(rows)


def apply_batch(store_root: str, batch: DataFrame, batch_id: int) -> None:
    store_batch(f"{store_root}/{CANDIDATES}", batch_candidates(batch), batch_id)


def run_item_stream(spark: SparkSession, landing_path: str, store_root: str,
                    checkpoint_path: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    configure(spark)
    return (item_log_stream(spark, landing_path, max_files_per_trigger).writeStream
            .foreachBatch(lambda df, batch_id: apply_batch(store_root, df, batch_id))
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start())


def current_items(spark: SparkSession, store_root: str) -> DataFrame:
    """The catalog in the item dimension's shape."""
    state = _fold(spark.read.parquet(f"{store_root}/{CANDIDATES}"))
    return state.select(
        "item_key",
        F.col("attrs.brand_name").alias("brand_name"),
        F.col("attrs.category").alias("category"),
        F.col("attrs.item_name_en").alias("item_name_en"),
        F.col("attrs.weight_in_grams").alias("weight_in_grams"),
        F.col("price.price_including_vat").alias("current_price_including_vat"),
        F.when(F.col("price").isNotNull(), F.lit(False)).alias("has_no_positive_price"),
        F.col("price.valid_from_utc").alias("price_effective_from_utc"),
        F.col("attrs.valid_from_utc").alias("last_seen_in_logs_utc"),
    ).select(*ITEM_COLUMNS)

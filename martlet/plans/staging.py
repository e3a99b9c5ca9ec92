"""Staging: row-preserving cleanup of the raw feeds, no business logic."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martlet.functions.parsing import utc_time


def stg_item_logs(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every log row, repeats kept, with the log time as a UTC instant.
    ``keep`` names extra columns to carry along."""
    return raw.select(
        "log_item_id", "item_key",
        utc_time("time_log_created_utc", "log time").alias("time_log_created_utc"),
        "payload_json", *keep,
    )


def stg_promos(raw: DataFrame) -> DataFrame:
    """Promotion windows unchanged (type keeps its case and padding)."""
    return raw.select("promo_start_date", "promo_end_date", "item_key", "promo_type",
                      "discount_in_percentage")


def stg_purchase_logs(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every order row with the order time as a UTC instant and eight columns.
    ``keep`` names extra columns to carry along."""
    return raw.select(
        utc_time("time_order_received_utc", "order time").alias("time_order_received_utc"),
        "purchase_key", "customer_key", "delivery_distance_line_meters", "service_fee",
        "courier_base_fee", "total_basket_value", "item_basket_description", *keep,
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result by name for SQL users without storing it."""
    df.createOrReplaceTempView(name)
    return df

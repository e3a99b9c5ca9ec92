"""Daily reports per item category and per item, at list prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.exact import MICROS, micros, round_micros, round_ratio
from martlet.operators.lookups import digest, lookup

CATEGORY_REPORT_COLUMNS = [
    "category_date_key", "order_date", "category", "revenue", "units_sold", "orders",
    "distinct_items_sold", "promo_units_sold", "promo_orders", "avg_unit_price",
    "promo_unit_share", "promo_order_share",
]

ITEM_REPORT_COLUMNS = [
    "item_date_key", "order_date", "item_key", "item_name_en", "category", "revenue",
    "units_sold", "orders", "promo_units_sold", "promo_orders", "avg_unit_price",
    "promo_unit_share", "promo_order_share",
]


def _later(df: DataFrame, since: Column | None) -> DataFrame:
    return df if since is None else df.where(F.col("time_order_received_utc") >= since)


def report_lines(lines: DataFrame, orders: DataFrame, items: DataFrame,
                 since: Column | None = None) -> DataFrame:
    """Order lines with their order's promo flag and the columns of ``items``, which
    has a row per ``item_key``; ``since`` optionally keeps only later order times.

    Lines meet the items first and orders are told apart by digests (``_a``, ``_b``), so no key is shuffled.
    """
    first, second = digest("purchase_key")
    key = [first.alias("_a"), second.alias("_b")]
    l = _later(lines, since).where(F.col("purchase_key").isNotNull()).select(
        *key, "item_key", "quantity", "item_price_at_purchase", F.to_date("time_order_received_utc").alias("order_date"))
    # A line has its order's time, so earlier orders cannot match.
    o = _later(orders, since).select(*key, "is_promo_order")
    return l.join(items, "item_key").drop("item_key").join(o, ["_a", "_b"])


def _measures(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Units, orders and revenue per ``keys``, of all orders and of promotion orders.

    Lines are first added up per order, so that orders can simply be counted.
    """
    per_order = lines.groupBy(*keys, "_a", "_b").agg(
        F.sum(F.col("quantity") * micros("item_price_at_purchase")).alias("_revenue"),
        F.sum("quantity").alias("_units"), F.count_if(F.col("is_promo_order")).alias("_promo_lines"),
        F.coalesce(F.sum(F.when(F.col("is_promo_order"), F.col("quantity"))), F.lit(0)).alias("_promo_units"))
    return per_order.groupBy(*keys).agg(
        F.sum("_revenue").alias("_revenue"), F.sum("_units").alias("units_sold"), F.count(F.lit(1)).alias("orders"),
        F.sum("_promo_units").alias("promo_units_sold"), F.count_if(F.col("_promo_lines") > 0).alias("promo_orders"))


def _ratios() -> list[Column]:
    return [
        round_micros(F.col("_revenue"), 2).alias("revenue"),
        round_ratio(F.col("_revenue"), F.col("units_sold") * F.lit(MICROS), 3).alias("avg_unit_price"),
        round_ratio(F.col("promo_units_sold"), F.col("units_sold"), 3).alias("promo_unit_share"),
        round_ratio(F.col("promo_orders"), F.col("orders"), 3).alias("promo_order_share"),
    ]


def rep_category_performance(lines: DataFrame, orders: DataFrame, items: DataFrame,
                             since: Column | None = None) -> DataFrame:
    """Per UTC day and current category: revenue at list price (2 places),
    units, orders, distinct items, units and orders of promotion orders, and
    the derived unit price and shares (3 places)."""
    categories = lookup(items.select("item_key", "category"))
    base = report_lines(lines, orders, categories, since)
    # Which items sold on a day needs no orders, and one row per item and day is all that is counted.
    sold = _later(lines, since).select(F.to_date("time_order_received_utc").alias("_day"), "item_key").distinct()
    distinct = (sold.join(categories.withColumnRenamed("category", "_of"), "item_key").groupBy("_day", "_of")
                .agg(F.count_if(F.col("item_key").isNotNull()).alias("distinct_items_sold")))
    agg = _measures(base, ["order_date", "category"]).join(
        distinct, F.col("order_date").eqNullSafe(F.col("_day")) & F.col("category").eqNullSafe(F.col("_of"))).drop("_day", "_of")
    out = agg.select(
        F.concat(F.col("category"), F.lit("_"), F.date_format("order_date", "yyyyMMdd")
                 ).alias("category_date_key"),
        "*", *_ratios())
    return out.select(*CATEGORY_REPORT_COLUMNS)


def rep_item_performance(lines: DataFrame, orders: DataFrame, items: DataFrame,
                         since: Column | None = None) -> DataFrame:
    """Per UTC day and item, with its current name and category: the same
    measures as the category report, without distinct items."""
    numbered = lookup(items.select("item_key", "item_name_en", "category", F.monotonically_increasing_id().alias("_item")))
    # Items are numbers until their names are needed.
    base = report_lines(lines, orders, numbered.select("item_key", "_item"), since)
    agg = _measures(base, ["order_date", "_item"]).join(numbered, "_item")
    out = agg.select(
        F.concat(F.col("item_key"), F.lit("_"), F.date_format("order_date", "yyyyMMdd")
                 ).alias("item_date_key"),
        "*", *_ratios())
    return out.select(*ITEM_REPORT_COLUMNS)

"""Validation queries: sizes, duplicates, cardinalities, price audits,
orphans, basket traces and basket reconciliation against recorded totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.exact import MICROS, exact_quotient, micros, round_ratio
from martlet.functions.parsing import UNKNOWN_BRAND
from martlet.operators.baskets import explode_basket
from martlet.operators.temporal import latest_per_key
from martlet.plans.models import promo_days, version_rank

# Basket totals may differ from their lines by this much (euros) and still match.
TOLERANCE = 0.05


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table (repeats included), all counted in one job."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count")
                   for name, df in tables.items()])


def duplicate_keys(pairs: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Key values seen more than once per (table, column); NULL is a group."""
    return _union([df.groupBy(F.col(col).cast("string").alias("key_value")).count()
                   .where(F.col("count") > 1)
                   .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                           "key_value", F.col("count").alias("occurrences"))
                   for name, df, col in pairs])


def distinct_counts(pairs: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Exact number of distinct non-NULL values per (table, column)."""
    return _union([df.agg(F.count_distinct(col).alias("distinct_values"))
                   .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                           "distinct_values")
                   for name, df, col in pairs])


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The values a column takes, NULL included once."""
    return df.select(col).distinct()


def vat_rate_values(history: DataFrame) -> DataFrame:
    return distinct_values(history, "vat_percentage")


def missing_price_versions(history: DataFrame) -> DataFrame:
    """History rows logged without a usable price, repeats kept."""
    return history.where(F.col("price_including_vat").isNull()).select(
        "log_item_id", "item_key", "valid_from_utc")


def candidate_key_collisions(df: DataFrame, key: str) -> DataFrame:
    """Values of a composed key that occur more than once."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def history_key_collisions(history: DataFrame) -> DataFrame:
    return candidate_key_collisions(history, "item_history_key")


def value_distribution(df: DataFrame, col: str, count_name: str) -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def price_class_counts(history: DataFrame) -> DataFrame:
    return value_distribution(history, "price_type", "count_price_types")


def promo_order_counts(orders: DataFrame) -> DataFrame:
    return value_distribution(orders, "is_promo_order", "order_count")


def current_version_audit(history: DataFrame) -> DataFrame:
    """Price classes of the latest open version of every item."""
    open_versions = history.where(F.col("valid_to_utc").isNull())
    current = latest_per_key(open_versions, "item_key", version_rank(), ["price_type"])
    return current.groupBy("price_type").agg(F.count(F.lit(1)).alias("items"))


def latest_valid_price(history: DataFrame) -> DataFrame:
    """Each item's latest positive price and when it took effect."""
    positive = history.where(F.col("price_including_vat") > 0)
    return latest_per_key(positive, "item_key", version_rank(),
                          ["price_including_vat", "valid_from_utc"])


def unbranded_items(items: DataFrame) -> DataFrame:
    """Catalog items whose latest version names no brand (the default brand)."""
    return items.where(F.col("brand_name") == F.lit(UNKNOWN_BRAND)).select(
        "item_key", "item_name_en", "category", "last_seen_in_logs_utc")


def positive_price_items(items: DataFrame) -> DataFrame:
    return items.where(F.col("current_price_including_vat") > 0).select(
        "item_key", "item_name_en", "category", "current_price_including_vat")


def orphan_count(orders: DataFrame, customers: DataFrame, lines: DataFrame,
                 items: DataFrame) -> DataFrame:
    """Orders with an unknown customer and lines with an unknown item (NULL keys count)."""
    bad_customers = orders.join(customers.select("customer_key").distinct(), "customer_key",
                                "left_anti").agg(F.count(F.lit(1)).alias("invalid_customer_rows"))
    bad_items = lines.join(items.select("item_key").distinct(), "item_key",
                           "left_anti").agg(F.count(F.lit(1)).alias("invalid_item_rows"))
    return _side_by_side(bad_customers, bad_items)


def _side_by_side(a: DataFrame, b: DataFrame) -> DataFrame:
    """Two one-row, one-column results as one row of two columns."""
    ca, cb = a.columns[0], b.columns[0]
    stacked = (a.select(F.lit(ca).alias("_k"), F.col(ca).alias("_v"))
               .unionByName(b.select(F.lit(cb).alias("_k"), F.col(cb).alias("_v"))))
    return stacked.agg(F.max(F.when(F.col("_k") == ca, F.col("_v"))).alias(ca),
                       F.max(F.when(F.col("_k") == cb, F.col("_v"))).alias(cb))


def basket_list_orphans(orders: DataFrame, items: DataFrame) -> DataFrame:
    """(order, listed item) pairs whose item is not in the catalog."""
    pieces = orders.where(F.col("items_in_basket").isNotNull()).select(
        "purchase_key", F.explode(F.split("items_in_basket", ",")).alias("_piece"))
    trimmed = pieces.select(F.trim(F.col("_piece")).alias("item_key"))
    unknown = trimmed.join(items.select("item_key").distinct(), "item_key", "left_anti")
    return unknown.agg(F.count(F.lit(1)).alias("invalid_item_rows"))


def order_trace(purchases: DataFrame, lines: DataFrame,
                purchase_keys: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Each basket entry of the chosen orders (all when ``purchase_keys`` is None),
    in basket position, with the price and smallest discount its line got
    (NULL when dropped as unpriced) and the order's recorded total."""
    orders = purchases
    if isinstance(purchase_keys, DataFrame):
        orders = orders.join(purchase_keys.select("purchase_key").distinct(), "purchase_key", "left_semi")
    elif purchase_keys is not None:
        orders = orders.where(F.col("purchase_key").isin(list(purchase_keys)))
    entries = explode_basket(orders, ["purchase_key", "total_basket_value"], with_position=True)
    priced = lines.groupBy("purchase_key", "item_key").agg(
        F.min("item_price_at_purchase").alias("item_price_at_purchase"),
        F.min("discount_in_percentage").alias("discount_in_percentage"))
    traced = entries.join(priced, ["purchase_key", "item_key"], "left")
    return traced.select("purchase_key", "entry_index", "item_key", "item_count",
                         "item_price_at_purchase", "discount_in_percentage", "total_basket_value")


def item_trace(history: DataFrame, items: DataFrame, item_keys: Sequence[str] | None = None) -> DataFrame:
    """Every version of the chosen items (all when ``item_keys`` is None) with its
    raw log, and whether the catalog takes its attributes or price from it.

    Versions tied in time, log id and price get the same flags."""
    if item_keys is not None:
        history = history.where(F.col("item_key").isin(list(item_keys)))
    place = F.struct("valid_from_utc", "log_item_id", F.col("price_including_vat").isNotNull().alias("priced"),
                     F.coalesce("price_including_vat", F.lit(0.0)).alias("price"))
    positive = F.coalesce(F.col("price_including_vat") > 0, F.lit(False))
    newest = history.groupBy("item_key").agg(F.max(place).alias("_newest"), F.max(F.when(positive, place)).alias("_priced"))
    prices = items.select("item_key", F.col("current_price_including_vat").alias("catalog_price"))
    return (history.join(newest, "item_key").join(prices, "item_key", "left")
            .withColumn("is_latest_log", place.eqNullSafe(F.col("_newest")))
            .withColumn("is_catalog_price", positive & place.eqNullSafe(F.col("_priced")))
            .select("item_key", "log_item_id", "valid_from_utc", "valid_to_utc", "payload_json", "category",
                    "price_including_vat", "price_type", "is_latest_log", "is_catalog_price", "catalog_price"))


def _gross_by_order(lines: DataFrame) -> DataFrame:
    return lines.groupBy("purchase_key").agg(
        F.sum(micros("item_price_at_purchase") * F.col("quantity")).alias("_gross"))


def reconcile_gross(orders: DataFrame, lines: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Non-promotion orders whose priced lines differ from the recorded total
    by more than the tolerance (exact micro-euros; orders without lines skipped)."""
    gross = _gross_by_order(lines)
    checked = (orders.where(~F.col("is_promo_order") & F.col("total_basket_value").isNotNull())
               .select("purchase_key", micros("total_basket_value").alias("_total"))
               .join(gross, "purchase_key"))
    off = checked.where(F.abs(F.col("_gross") - F.col("_total")) > F.lit(round(tolerance * MICROS)))
    return off.agg(F.count(F.lit(1)).alias("mismatched_non_promo_orders"))


def reconcile_discounted(orders: DataFrame, lines: DataFrame, promo: DataFrame,
                         tolerance: float = TOLERANCE) -> DataFrame:
    """Orders whose lines, repriced with every promotion running at order time,
    differ from the recorded total by more than the tolerance, largest gap first."""
    # Every running window pairs with the line (windows start and end at UTC
    # midnights, so matching the line's UTC day is matching its time).
    windows = promo_days(promo, with_discount=True, distinct=False).drop("_promoted")
    paired = (lines.select("purchase_key", "item_key", "quantity", "item_price_at_purchase",
                           F.to_date("time_order_received_utc").alias("promo_day"))
              .join(windows, ["item_key", "promo_day"], "left"))
    # In units of 10^-8 euros: micro-euros times the paid percentage.
    line_gross = micros("item_price_at_purchase") * F.col("quantity")
    discount = F.coalesce(F.col("discount_in_percentage"), F.lit(0))
    per_order = paired.groupBy("purchase_key").agg(
        F.sum(line_gross).alias("_gross"),
        F.sum(line_gross * (F.lit(100) - discount)).alias("_discounted"))
    recorded = orders.where(F.col("total_basket_value").isNotNull()).select(
        "purchase_key", "total_basket_value", (micros("total_basket_value") * F.lit(100)).alias("_total"))
    joined = recorded.join(per_order, "purchase_key")
    gap = F.col("_discounted") - F.col("_total")
    off = joined.where(F.abs(gap) > F.lit(round(tolerance * MICROS * 100)))
    return off.orderBy(F.abs(gap).desc(), F.col("purchase_key")).select(
        "purchase_key",
        F.col("total_basket_value").alias("recorded_basket_value"),
        exact_quotient(F.col("_discounted"), F.lit(MICROS * 100)).alias("discounted_basket_value"),
        exact_quotient(F.col("_gross"), F.lit(MICROS)).alias("gross_basket_value"),
        round_ratio(gap, F.lit(MICROS * 100), 2).alias("value_difference"),
    )


def late_order_audit(stored_orders: DataFrame, delivery: DataFrame) -> DataFrame:
    """Orders of a delivery that a strict watermark load skips: received at or
    before the stored maximum order time. ``reason`` is ``resent`` when the
    stored orders already hold the key and ``late`` otherwise."""
    mark = stored_orders.agg(F.max("time_order_received_utc").alias("m")).first()["m"]
    if mark is None:
        return delivery.select("purchase_key", "time_order_received_utc", "customer_key",
                               F.lit(None).cast("string").alias("reason")).limit(0)
    skipped = delivery.where(F.col("time_order_received_utc") <= F.lit(mark))
    stored_keys = stored_orders.select("purchase_key").distinct().withColumn("_stored", F.lit(True))
    return skipped.join(stored_keys, "purchase_key", "left").select(
        "purchase_key", "time_order_received_utc", "customer_key",
        F.when(F.col("_stored"), F.lit("resent")).otherwise(F.lit("late")).alias("reason"))

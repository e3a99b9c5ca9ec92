"""Core models: customer, item history, item, promotion and the two facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions import parsing as P
from martlet.operators.baskets import (basket_item_keys, basket_total_items, explode_basket, joined_keys,
                                       parsed_basket)
from martlet.operators.lookups import DIGEST_BYTES, digest, lookup
from martlet.operators.temporal import asof_intervals, asof_join, scd2_intervals

# The fixed "now" of the promotion active flag, for reproducible runs.
DEFAULT_AS_OF = dt.datetime(2023, 12, 1, 0, 0, 0)

HISTORY_COLUMNS = [
    "item_history_key", "log_item_id", "item_key", "brand_name", "category", "item_name_en",
    "price_including_vat", "vat_percentage", "price_type", "weight_in_grams",
    "time_item_created_in_source_utc", "valid_from_utc", "valid_to_utc", "payload_json",
]

ITEM_COLUMNS = [
    "item_key", "brand_name", "category", "item_name_en", "weight_in_grams",
    "current_price_including_vat", "has_no_positive_price", "price_effective_from_utc",
    "last_seen_in_logs_utc",
]

PROMO_COLUMNS = [
    "promo_key", "item_key", "promo_start_utc", "promo_end_utc", "promo_type",
    "discount_in_percentage", "is_current_promo", "promo_length_days",
]

ORDER_COLUMNS = [
    "purchase_key", "time_order_received_utc", "time_order_received_date", "customer_key",
    "is_returning_customer", "delivery_distance_meters", "service_fee", "courier_base_fee",
    "total_basket_value", "total_items_in_basket", "items_in_basket", "is_promo_order",
]

LINE_COLUMNS = [
    "purchase_item_key", "purchase_key", "time_order_received_utc", "item_key", "quantity",
    "item_price_at_purchase", "was_on_promo", "discount_in_percentage",
]


def version_order(ts: str = "valid_from_utc", log_id: str = "log_item_id",
                  price: str = "price_including_vat") -> list[Column]:
    """Order of item versions: time, log id, then price ascending with NULL first."""
    return [F.col(ts).asc(), F.col(log_id).asc(), F.col(price).asc_nulls_first()]


def version_rank(ts: str = "valid_from_utc", log_id: str = "log_item_id",
                 price: str = "price_including_vat", payload: str = "payload_json") -> Column:
    """The same order as one comparable value, for ``max_by``; exact repeats
    are told apart by a payload hash so the pick is deterministic."""
    return F.struct(F.col(ts), F.col(log_id), F.col(price).isNotNull(),
                    F.coalesce(F.col(price), F.lit(0.0)), F.xxhash64(F.col(payload)))


def dim_customer(purchases: DataFrame) -> DataFrame:
    """One row per customer: first and last order time, orders, returning flag."""
    agg = purchases.groupBy("customer_key").agg(
        F.min("time_order_received_utc").alias("first_purchase_date"),
        F.max("time_order_received_utc").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("total_purchases"),
    )
    return agg.withColumn("is_returning_customer", F.col("total_purchases") > 1)


def item_versions(item_logs: DataFrame) -> DataFrame:
    """The payload of each log flattened into typed columns (no validity end yet)."""
    p = P.parsed_payload("payload_json")
    flat = item_logs.select(
        "log_item_id", "item_key",
        F.col("time_log_created_utc").alias("valid_from_utc"),
        p["time_item_created_in_source_utc"].try_cast("timestamp").alias("time_item_created_in_source_utc"),
        F.coalesce(p["brand_name"], F.lit(P.UNKNOWN_BRAND)).alias("brand_name"),
        p["item_category"].alias("category"),
        P.payload_english_name(p).alias("item_name_en"),
        P.payload_price(p).alias("price_including_vat"),
        P.payload_vat(p).alias("vat_percentage"),
        p["weight_in_grams"].try_cast("long").alias("weight_in_grams"),
        "payload_json",
    )
    return flat.select(
        F.concat(F.col("item_key"), F.lit("_"),
                 F.date_format("valid_from_utc", "yyyyMMddHHmmss"), F.lit("_"),
                 F.coalesce(P.price_text(F.col("price_including_vat")), F.lit("missing"))
                 ).alias("item_history_key"),
        "*",
        P.price_class(F.col("price_including_vat")).alias("price_type"),
    )


def dim_item_history(item_logs: DataFrame) -> DataFrame:
    """One typed version row per log, ended at the next log of the same item."""
    versions = item_versions(item_logs)
    closed = scd2_intervals(versions, "item_key", version_order(), "valid_from_utc", "valid_to_utc")
    return closed.select(*HISTORY_COLUMNS)


def dim_item(history: DataFrame) -> DataFrame:
    """Current catalog: attributes of the latest version, price of the latest
    positive one (later missing, zero or negative prices do not replace it)."""
    rank = version_rank()
    positive_rank = F.when(F.col("price_including_vat") > 0, rank)
    agg = history.groupBy("item_key").agg(
        F.max_by(F.struct("brand_name", "category", "item_name_en", "weight_in_grams",
                          "valid_from_utc"), rank).alias("_a"),
        F.max_by(F.struct("price_including_vat", "valid_from_utc"), positive_rank).alias("_p"),
    )
    return agg.select(
        "item_key",
        F.col("_a.brand_name").alias("brand_name"),
        F.col("_a.category").alias("category"),
        F.col("_a.item_name_en").alias("item_name_en"),
        F.col("_a.weight_in_grams").alias("weight_in_grams"),
        F.col("_p.price_including_vat").alias("current_price_including_vat"),
        F.when(F.col("_p").isNotNull(), F.lit(False)).alias("has_no_positive_price"),
        F.col("_p.valid_from_utc").alias("price_effective_from_utc"),
        F.col("_a.valid_from_utc").alias("last_seen_in_logs_utc"),
    )


def dim_promo(promos: DataFrame, as_of: dt.datetime | Column | None = None) -> DataFrame:
    """Promotion windows as UTC instants with normalised type, length and an
    active flag at ``as_of`` (start included, end excluded)."""
    now = F.current_timestamp() if as_of is None else (
        as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp"))
    start = F.col("promo_start_date").cast("timestamp")
    end = F.col("promo_end_date").cast("timestamp")
    return promos.select(
        F.concat(F.col("item_key"), F.lit("_"), F.date_format("promo_start_date", "yyyyMMdd"),
                 F.lit("_"), F.date_format("promo_end_date", "yyyyMMdd")).alias("promo_key"),
        "item_key",
        start.alias("promo_start_utc"),
        end.alias("promo_end_utc"),
        F.lower(F.regexp_replace("promo_type", "^\\s+|\\s+$", "")).alias("promo_type"),
        F.col("discount_in_percentage").cast("long").alias("discount_in_percentage"),
        ((start <= now) & (now < end)).alias("is_current_promo"),
        F.datediff("promo_end_date", "promo_start_date").cast("long").alias("promo_length_days"),
    )


def promo_days(promo: DataFrame, with_discount: bool, distinct: bool = True) -> DataFrame:
    """The UTC days each item is promoted (per discount when asked), distinct
    unless ``distinct`` is False (then one row per window and day).

    Promotion windows start and end at UTC midnights, so an order time lies in
    a window exactly when its UTC day is one of the window's days. Joining on
    (item, day) needs no range condition, collapses overlapping windows with
    equal discounts, and spreads a best-selling item over all of its days.
    """
    extra = ["discount_in_percentage"] if with_discount else []
    live = promo.where(F.col("promo_end_utc") > F.col("promo_start_utc"))
    days = live.select(
        "item_key", *extra,
        F.explode(F.sequence(F.to_date("promo_start_utc"),
                             F.date_sub(F.to_date("promo_end_utc"), 1))).alias("promo_day"))
    return (days.distinct() if distinct else days).withColumn("_promoted", F.lit(True))


# What tells the versions of an order apart, as far as promotions are concerned.
ORDER_VERSION = ["purchase_key", "time_order_received_utc", "_basket"]


def promo_orders(purchases: DataFrame, promo: DataFrame) -> DataFrame:
    """Digests of the order versions with some basket item under promotion at order time."""
    entries = explode_basket(purchases.where(F.col("purchase_key").isNotNull()), ORDER_VERSION).withColumn(
        "promo_day", F.to_date("time_order_received_utc"))
    hits = entries.join(lookup(promo_days(promo, with_discount=False).drop("_promoted")),
                        ["item_key", "promo_day"], "left_semi")
    first, second = digest(*ORDER_VERSION)
    return hits.select(first.alias("_promo_a"), second.alias("_promo_b")).distinct()


def fct_purchases(purchases: DataFrame, promo: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order with its date, basket totals, item list, the customer's
    returning flag and whether any basket item was on promotion."""
    purchases = purchases.withColumn("_basket", F.xxhash64("item_basket_description"))
    first, second = digest(*ORDER_VERSION)
    parsed = parsed_basket(purchases).select(
        first.alias("_a"), second.alias("_b"), "purchase_key", "time_order_received_utc",
        F.to_date("time_order_received_utc").alias("time_order_received_date"),
        "customer_key",
        F.col("delivery_distance_line_meters").alias("delivery_distance_meters"),
        "service_fee", "courier_base_fee", "total_basket_value",
        basket_total_items(F.col("_entries")).alias("total_items_in_basket"),
        basket_item_keys(F.col("_entries")).alias("_keys"),
    )
    orders = parsed.withColumn("items_in_basket", joined_keys(F.col("_keys"))).drop("_keys")
    returning = lookup(customers.select("customer_key", "is_returning_customer"))
    # Few orders have a promotion, so the others meet them in place. The table is keyed by one
    # number, which takes less room than two; the second is compared within the join.
    same_version = (F.col("_a") == F.col("_promo_a")) & (F.col("_b").bitwiseXOR(F.col("_promo_b")) == 0)
    joined = (orders.join(returning, "customer_key", "left")
              .join(lookup(promo_orders(purchases, promo), DIGEST_BYTES), same_version, "left")
              .withColumn("is_promo_order", F.col("_promo_a").isNotNull()))
    return joined.select(*ORDER_COLUMNS)


def price_periods(history: DataFrame) -> DataFrame:
    """Per item, the periods in which each positive price is the latest positive one."""
    positive = history.where(F.col("price_including_vat") > 0)
    return asof_intervals(positive, "item_key", "valid_from_utc", version_order(),
                          ["price_including_vat"])


def fct_purchases_items(purchases: DataFrame, history: DataFrame, promo: DataFrame) -> DataFrame:
    """Each basket entry priced at the latest positive list price in force at
    order time (unpriced entries dropped), once per distinct discount of the
    promotions running then (or once, unpromoted)."""
    entries = explode_basket(purchases, ["purchase_key", "time_order_received_utc"])
    priced = asof_join(entries, price_periods(history), "item_key", "time_order_received_utc")
    promoted = (priced.withColumn("promo_day", F.to_date("time_order_received_utc"))
                .join(lookup(promo_days(promo, with_discount=True)), ["item_key", "promo_day"], "left"))
    return promoted.select(
        F.concat(F.col("purchase_key"), F.lit("_"), F.col("item_key")).alias("purchase_item_key"),
        "purchase_key", "time_order_received_utc", "item_key",
        F.col("item_count").alias("quantity"),
        F.col("price_including_vat").alias("item_price_at_purchase"),
        F.coalesce(F.col("_promoted"), F.lit(False)).alias("was_on_promo"),
        "discount_in_percentage",
    )

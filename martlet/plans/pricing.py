"""What prices, promotions and categories do to sales: lift, discount cost, price periods, unpriced entries,
restated categories and customers won by promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.exact import MICROS, exact_quotient, micros, round_micros, round_ratio
from martlet.operators.baskets import explode_basket
from martlet.operators.lookups import lookup, stored
from martlet.operators.temporal import asof_intervals, asof_join, scd2_intervals
from martlet.plans.models import price_periods, promo_days, version_order

DAY_MICROS = 86_400_000_000


def _first_priced(history: DataFrame) -> DataFrame:
    """Every logged item with the time of its first positive price (NULL if it never had one)."""
    return history.groupBy("item_key").agg(
        F.min(F.when(F.col("price_including_vat") > 0, F.col("valid_from_utc"))).alias("first_priced_utc"))


def promo_effect_by_discount(orders: DataFrame, lines: DataFrame, history: DataFrame, promo: DataFrame) -> DataFrame:
    """Units per item and day at each discount, against the plain days of the same items.

    Days are those with any order, from the item's first positive price on, so
    days on which an item didn't sell count.
    """
    dates = orders.select(F.to_date("time_order_received_utc").alias("day")).distinct()
    priced = _first_priced(history).where("first_priced_utc IS NOT NULL").select(
        "item_key", F.to_date("first_priced_utc").alias("day"))
    # Order days from each first-priced day on: one row per calendar day, so one small window.
    calendar = dates.withColumn("_open", F.lit(1)).unionByName(priced.select("day").distinct().withColumn("_open", F.lit(0)))
    ahead = Window.orderBy(F.col("day").desc())
    open_days = (calendar.groupBy("day").agg(F.sum("_open").alias("_open"))
                 .select("day", F.sum("_open").over(ahead).alias("_open_days")))
    promoted = (promo_days(promo, with_discount=True).withColumnRenamed("promo_day", "day").join(dates, "day", "left_semi")
                .join(priced.withColumnRenamed("day", "_first"), "item_key").where("day >= _first"))
    promoted_days = promoted.groupBy("item_key").agg(F.count_distinct("day").alias("_promo_days"))
    plain_units = lines.where("NOT was_on_promo").groupBy("item_key").agg(F.sum("quantity").alias("_plain_units"))
    plain = (priced.join(open_days, "day").join(promoted_days, "item_key").join(plain_units, "item_key", "left")
             .select("item_key", (F.col("_open_days") - F.col("_promo_days")).alias("_plain_days"), "_plain_units"))
    by_item = promoted.groupBy("discount_in_percentage", "item_key").agg(F.count(F.lit(1)).alias("_days"))
    by_discount = by_item.join(plain, "item_key").groupBy("discount_in_percentage").agg(
        F.sum("_days").alias("promo_item_days"), F.sum("_plain_days").alias("base_item_days"),
        F.coalesce(F.sum("_plain_units"), F.lit(0)).alias("base_units"))
    units = lines.where("was_on_promo").groupBy("discount_in_percentage").agg(F.sum("quantity").alias("_units"))
    return (by_discount.join(units, "discount_in_percentage", "left")
            .withColumn("promo_units", F.coalesce("_units", F.lit(0)))
            .withColumn("promo_units_per_day", F.try_divide("promo_units", "promo_item_days"))
            .withColumn("base_units_per_day", F.try_divide("base_units", "base_item_days"))
            .select("discount_in_percentage", "promo_item_days", "promo_units", "base_item_days", "base_units",
                    "promo_units_per_day", "base_units_per_day",
                    F.try_divide("promo_units_per_day", "base_units_per_day").alias("lift")))


def unpriced_sales_audit(purchases: DataFrame, history: DataFrame) -> DataFrame:
    """Per item, the basket entries left out of the order lines for lack of a price, and why."""
    items = _first_priced(history).withColumn("_logged", F.lit(True))
    # One shuffle by order serves both the grouping and the window; baskets are small.
    entries = (explode_basket(purchases, ["purchase_key", "time_order_received_utc"]).join(items, "item_key", "left")
               .withColumn("_priced", F.coalesce(F.col("first_priced_utc") <= F.col("time_order_received_utc"), F.lit(False)))
               .repartition("purchase_key")
               .withColumn("_has_lines", F.max("_priced").over(Window.partitionBy("purchase_key"))))
    by_order = entries.where("NOT _priced").groupBy("purchase_key", "item_key").agg(
        F.count(F.lit(1)).alias("_entries"), F.sum(F.coalesce("item_count", F.lit(0))).alias("_units"),
        F.first("_has_lines").alias("_has_lines"), F.first("first_priced_utc").alias("first_priced_utc"),
        F.first("_logged").alias("_logged"))
    reason = (F.when(F.col("_logged").isNull(), "unknown_item").when(F.col("first_priced_utc").isNull(), "never_priced")
              .otherwise("not_yet_priced"))
    return by_order.groupBy("item_key", reason.alias("reason"), "first_priced_utc").agg(
        F.sum("_entries").alias("unpriced_entries"), F.sum("_units").alias("unpriced_units"),
        F.count(F.lit(1)).alias("affected_orders"), F.count_if(~F.col("_has_lines")).alias("orders_without_lines")).select(
        "item_key", "reason", "unpriced_entries", "unpriced_units", "affected_orders", "orders_without_lines", "first_priced_utc")


def category_discount_cost(purchases: DataFrame, history: DataFrame, items: DataFrame, promo: DataFrame) -> DataFrame:
    """Per month and current category: revenue at list price, discount given and what is left.

    Each priced basket entry counts once, with the smallest discount running for it.
    """
    least = lookup(promo_days(promo, with_discount=True).groupBy("item_key", "promo_day").agg(
        F.min("discount_in_percentage").alias("_discount")))
    priced = asof_join(explode_basket(purchases, ["time_order_received_utc"]), price_periods(history), "item_key",
                       "time_order_received_utc")
    entries = (priced.withColumn("promo_day", F.to_date("time_order_received_utc")).join(least, ["item_key", "promo_day"], "left")
               .join(items.select("item_key", "category"), "item_key", "left"))
    gross = F.col("item_count") * micros("price_including_vat")
    sums = entries.groupBy(F.date_format("time_order_received_utc", "yyyy-MM").alias("order_month"), "category").agg(
        (F.sum(gross) * 100).alias("_list"), F.sum(gross * F.coalesce("_discount", F.lit(0))).alias("_given"))
    unit = F.lit(100 * MICROS)
    return sums.select("order_month", "category", round_ratio(F.col("_list"), unit, 2).alias("list_revenue"),
                       round_ratio(F.col("_given"), unit, 2).alias("discount_given"),
                       round_ratio(F.col("_list") - F.col("_given"), unit, 2).alias("net_revenue"),
                       round_ratio(F.col("_given"), F.col("_list"), 3).alias("discount_share"))


def price_changes(history: DataFrame) -> DataFrame:
    """Per item, the longest periods with one price, each with the price before it."""
    periods = price_periods(history)
    before = periods.select("item_key", F.col("_to").alias("_from"), F.col("price_including_vat").alias("previous_price"))
    # Periods follow each other without gaps, so the one before ends where this one starts.
    starts = periods.drop("_to").join(before.where("_from IS NOT NULL"), ["item_key", "_from"], "left").where(
        "previous_price IS NULL OR previous_price <> price_including_vat")
    return scd2_intervals(starts, "item_key", [F.col("_from")], "_from", "_to")


def price_period_sales(purchases: DataFrame, history: DataFrame) -> DataFrame:
    """Units sold per day in each price period, over the time between the first and the last order."""
    seen = purchases.agg(*(F.unix_micros(f("time_order_received_utc")) for f in (F.min, F.max))).first()
    periods = stored(price_changes(history))
    sold = asof_join(explode_basket(purchases, ["time_order_received_utc"]),
                     periods.select("item_key", F.col("_from").alias("price_from_utc"), "_from", "_to"), "item_key", "time_order_received_utc")
    units = sold.groupBy("item_key", "price_from_utc").agg(F.sum("item_count").alias("_units"))
    first, last = (F.lit(x).cast("long") for x in seen)
    shared = F.least(F.unix_micros("_to"), last) - F.greatest(F.unix_micros("_from"), first)
    return (periods.withColumn("_shared", shared).withColumnRenamed("_from", "price_from_utc")
            .where(F.lit(seen[0] is not None) & (F.col("_shared") > 0))
            .join(units, ["item_key", "price_from_utc"], "left")
            .withColumn("units_sold", F.coalesce("_units", F.lit(0))).withColumn("observed_days", F.col("_shared") / F.lit(float(DAY_MICROS)))
            .select("item_key", "price_from_utc", F.col("_to").alias("price_to_utc"), F.col("price_including_vat").alias("list_price"),
                    "previous_price", "observed_days", "units_sold", (F.col("units_sold") / F.col("observed_days")).alias("units_per_day")))


def category_restatement(lines: DataFrame, history: DataFrame, items: DataFrame) -> DataFrame:
    """Per month and category, revenue by the items' current category and by the one at sale.

    Reports use the current category, so an item that changes it takes its past
    revenue along: ``moved_in`` to the new category, ``moved_out`` of the old one.
    """
    versions = asof_intervals(history, "item_key", "valid_from_utc", version_order(), ["category"]).withColumnRenamed("category", "_sold_as")
    sold = (asof_join(lines, versions, "item_key", "time_order_received_utc")
            .join(items.select("item_key", F.col("category").alias("_now")), "item_key")
            .groupBy(F.date_format("time_order_received_utc", "yyyy-MM").alias("order_month"), "_now", "_sold_as")
            .agg(F.sum(F.col("quantity") * micros("item_price_at_purchase")).alias("_revenue")))
    none, revenue = F.lit(0).cast("long"), F.col("_revenue")
    moved = F.when(~F.col("_now").eqNullSafe(F.col("_sold_as")), revenue).otherwise(none)
    names = ["category", "revenue_current", "revenue_at_sale", "moved_in", "moved_out"]
    sides = [(F.col("_now"), revenue, none, moved, none), (F.col("_sold_as"), none, revenue, none, moved)]
    parts = F.array(*(F.struct(*(c.alias(n) for c, n in zip(side, names))) for side in sides))
    return (sold.select("order_month", F.inline(parts)).groupBy("order_month", "category")
            .agg(*(round_micros(F.sum(n), 2).alias(n) for n in names[1:])))


def promo_acquired_customers(orders: DataFrame, days: int = 90) -> DataFrame:
    """Whether customers whose first order was on promotion come back and spend as much as the others.

    Each customer is followed for ``days`` after the first order; those who came
    too late to be followed that long don't count.
    """
    newest = orders.agg(F.max(F.unix_micros("time_order_received_utc"))).first()[0]
    at, window = F.unix_micros("time_order_received_utc"), days * DAY_MICROS
    firsts = orders.groupBy("customer_key").agg(
        F.min_by(F.struct(at.alias("at"), "purchase_key", "is_promo_order"), F.struct("time_order_received_utc", "purchase_key")).alias("_first"))
    firsts = firsts.where(F.col("_first.at") + window <= F.lit(newest).cast("long"))
    later = (orders.select("customer_key", "purchase_key", at.alias("_at"), micros("total_basket_value").alias("_spend")).join(firsts, "customer_key")
             .where((F.col("purchase_key") != F.col("_first.purchase_key")) & (F.col("_at") <= F.col("_first.at") + window))
             .groupBy("customer_key").agg(F.count(F.lit(1)).alias("_later"), F.coalesce(F.sum("_spend"), F.lit(0)).alias("_spend")))
    sums = firsts.join(later, "customer_key", "left").groupBy(F.col("_first.is_promo_order").alias("first_order_on_promo")).agg(
        F.count(F.lit(1)).alias("customers"), F.count("_later").alias("returned_customers"),
        F.coalesce(F.sum("_later"), F.lit(0)).alias("_later"), F.coalesce(F.sum("_spend"), F.lit(0)).alias("_spend"))
    return sums.select("first_order_on_promo", "customers", "returned_customers", (F.col("returned_customers") / F.col("customers")).alias("return_rate"),
                       (F.col("_later") / F.col("customers")).alias("avg_later_orders"),
                       exact_quotient(F.col("_spend"), F.col("customers") * MICROS).alias("avg_later_spend"))

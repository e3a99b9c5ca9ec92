"""Business analyses over the built mart: delivery, fees, revenue, promotion
use, category and product performance, growth, seasonality, customers and
co-purchases. Money is summed exactly and rounded half away from zero."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.exact import (cents, exact_mean, long_mean, micros, round_micros, round_ratio,
                                     thousandths)
from martlet.operators.baskets import pair_counts

GROWTH_CUTOFF = dt.date(2023, 7, 1)
TOP_K = 20


def _day(orders: DataFrame) -> Column:
    return F.col("time_order_received_date").alias("order_date")


def _mean_of_3dp(col: str, places: int = 2) -> Column:
    """Plain mean of non-NULL 3-place values, rounded exactly."""
    return round_ratio(F.sum(thousandths(col)), F.count(col) * F.lit(1000), places)


def _sum_of_2dp(col: str, places: int = 2) -> Column:
    """Sum of 2-place amounts (already rounded daily revenue), rounded exactly."""
    return round_ratio(F.sum(cents(col)), F.lit(100), places)


# -- orders ---------------------------------------------------------------------------

def daily_delivery_area(orders: DataFrame) -> DataFrame:
    return orders.groupBy(_day(orders)).agg(
        F.count(F.lit(1)).alias("orders"),
        long_mean("delivery_distance_meters").alias("avg_delivery_distance_m"),
        F.max("delivery_distance_meters").alias("max_delivery_distance_m"))


def daily_fee_ratio(orders: DataFrame) -> DataFrame:
    both = F.col("service_fee").isNotNull() & F.col("courier_base_fee").isNotNull()
    fees = F.when(both, micros("service_fee") + micros("courier_base_fee"))
    agg = orders.groupBy(_day(orders)).agg(
        exact_mean("service_fee").alias("avg_service_fee"),
        exact_mean("courier_base_fee").alias("avg_courier_fee"),
        exact_mean("total_basket_value").alias("avg_basket_value"),
        F.sum(fees).alias("_fees"), F.count(fees).alias("_nfees"),
        F.sum(micros("total_basket_value")).alias("_basket"),
        F.count("total_basket_value").alias("_nbasket"))
    # mean(fees) / mean(basket) = (fees * n_basket) / (n_fees * basket)
    ratio = round_ratio(F.col("_fees").cast("decimal(38,0)") * F.col("_nbasket"),
                        F.col("_basket").cast("decimal(38,0)") * F.col("_nfees"), 2)
    return agg.select("order_date", "avg_service_fee", "avg_courier_fee", "avg_basket_value",
                      F.when(F.col("_nfees") > 0, ratio).alias("fee_to_basket_ratio"))


def monthly_revenue(orders: DataFrame) -> DataFrame:
    return orders.groupBy(F.date_format("time_order_received_utc", "yyyy-MM").alias("order_month")).agg(
        round_micros(F.sum(micros("total_basket_value")), 2).alias("total_revenue_in_euros"))


def daily_courier_cost(orders: DataFrame) -> DataFrame:
    return orders.groupBy(_day(orders)).agg(
        round_micros(F.sum(micros("courier_base_fee")), 2).alias("total_courier_costs_in_euros"))


def promo_adoption(orders: DataFrame) -> DataFrame:
    agg = orders.agg(
        F.count_distinct("customer_key").alias("total_customers"),
        F.count_distinct(F.when(F.col("is_promo_order"), F.col("customer_key"))).alias("promo_customers"))
    return agg.select("total_customers", "promo_customers",
                      round_ratio(F.col("promo_customers"), F.col("total_customers"), 2)
                      .alias("pct_customers_using_promos"))


def customer_retention(orders: DataFrame) -> DataFrame:
    return orders.agg(
        F.count_distinct("customer_key").alias("total_customers"),
        F.count_distinct(F.when(F.col("is_returning_customer"), F.col("customer_key")))
        .alias("returning_customers"))


def flagged_customer_counts(orders: DataFrame) -> DataFrame:
    return orders.agg(
        F.count_distinct(F.when(F.col("is_returning_customer"), F.col("customer_key")))
        .alias("returning_customers"),
        F.count_distinct(F.when(F.col("is_promo_order"), F.col("customer_key")))
        .alias("customers_with_promo_orders"))


def customer_value_summary(orders: DataFrame) -> DataFrame:
    """Per customer: orders, spend, promotion orders, first and last order day
    and mean basket size. Partial aggregation keeps a hot account cheap."""
    return orders.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("orders"),
        round_micros(F.sum(micros("total_basket_value")), 2).alias("total_spent"),
        F.count_if(F.col("is_promo_order")).alias("promo_orders"),
        F.min("time_order_received_date").alias("first_order_date"),
        F.max("time_order_received_date").alias("last_order_date"),
        long_mean("total_items_in_basket").alias("avg_items_per_order"))


# -- lines ----------------------------------------------------------------------------

def daily_item_sales(lines: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    base = (lines.select("purchase_key", "item_key", "quantity", "item_price_at_purchase")
            .join(orders.select("purchase_key", "time_order_received_date"), "purchase_key")
            .join(items.select("item_key", "item_name_en"), "item_key"))
    return base.groupBy(F.col("time_order_received_date").alias("order_date"), "item_key",
                        "item_name_en").agg(
        exact_mean("item_price_at_purchase").alias("avg_price"),
        F.sum("quantity").alias("units_sold"))


def daily_promo_units(lines: DataFrame, orders: DataFrame) -> DataFrame:
    promoted = lines.where(F.col("was_on_promo")).select("purchase_key", "quantity")
    base = promoted.join(orders.select("purchase_key", "time_order_received_date"), "purchase_key")
    return base.groupBy(F.col("time_order_received_date").alias("order_date")).agg(
        F.sum("quantity").alias("promo_items_sold"))


def co_purchase_pairs(lines: DataFrame, items: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k item pairs most often on the same order, with names and categories."""
    pairs = pair_counts(lines, "purchase_key", "item_key")
    top = (pairs.select(F.col("item_key_a").alias("item_a_key"), F.col("item_key_b").alias("item_b_key"),
                        F.col("count").alias("times_bought_together"))
           .orderBy(F.col("times_bought_together").desc(), "item_a_key", "item_b_key").limit(k))
    # Look up names only for the k pairs: the catalog is filtered by a broadcast
    # of at most 2k keys instead of being joined whole.
    wanted = top.select(F.explode(F.array("item_a_key", "item_b_key")).alias("item_key")).distinct()
    names = (items.select("item_key", "item_name_en", "category")
             .join(F.broadcast(wanted), "item_key", "left_semi"))
    a = names.select(F.col("item_key").alias("item_a_key"), F.col("item_name_en").alias("item_a_name"),
                     F.col("category").alias("item_a_category"))
    b = names.select(F.col("item_key").alias("item_b_key"), F.col("item_name_en").alias("item_b_name"),
                     F.col("category").alias("item_b_category"))
    return (top.join(F.broadcast(a), "item_a_key", "left").join(F.broadcast(b), "item_b_key", "left")
            .select("item_a_key", "item_b_key", "times_bought_together", "item_a_name",
                    "item_a_category", "item_b_name", "item_b_category")
            .orderBy(F.col("times_bought_together").desc(), "item_a_key", "item_b_key"))


# -- category report ------------------------------------------------------------------

def category_ranking(cat: DataFrame) -> DataFrame:
    return cat.groupBy("category").agg(
        _sum_of_2dp("revenue").alias("total_revenue"),
        F.sum("units_sold").alias("total_units_sold"),
        F.sum("orders").alias("total_orders")).orderBy(F.col("total_revenue").desc_nulls_last(), "category")


def category_promo_dependence(cat: DataFrame) -> DataFrame:
    return cat.groupBy("category").agg(
        _sum_of_2dp("revenue").alias("total_revenue"),
        _mean_of_3dp("promo_unit_share").alias("avg_promo_unit_share"),
        _mean_of_3dp("promo_order_share").alias("avg_promo_order_share"))


def category_promo_split(cat: DataFrame) -> DataFrame:
    agg = cat.groupBy("category").agg(F.sum("promo_units_sold").alias("promo_units"),
                                      F.sum("units_sold").alias("_units"))
    return agg.select("category", "promo_units",
                      (F.col("_units") - F.col("promo_units")).alias("non_promo_units"),
                      round_ratio(F.col("promo_units"), F.col("_units"), 2).alias("promo_unit_ratio"))


def category_star_fragile(cat: DataFrame) -> DataFrame:
    return cat.groupBy("category").agg(
        _sum_of_2dp("revenue").alias("total_revenue"),
        _mean_of_3dp("promo_unit_share").alias("promo_dependency"),
        F.count_distinct("order_date").alias("active_days"))


def _monthly_cents(cat: DataFrame) -> DataFrame:
    """Revenue per category and observed month, in exact cents."""
    return cat.groupBy("category", F.trunc("order_date", "month").alias("month")).agg(
        F.sum(cents("revenue")).alias("cents"))


def category_growth(cat: DataFrame, cutoff: dt.date = GROWTH_CUTOFF) -> DataFrame:
    """Mean monthly revenue before and from the cutoff month, and the growth."""
    before = F.col("month") < F.lit(cutoff)
    agg = _monthly_cents(cat).groupBy("category").agg(
        F.sum(F.when(before, F.col("cents"))).alias("s1"), F.count(F.when(before, 1)).alias("c1"),
        F.sum(F.when(~before, F.col("cents"))).alias("s2"), F.count(F.when(~before, 1)).alias("c2"))
    s1, c1, s2, c2 = (F.col(c) for c in ("s1", "c1", "s2", "c2"))
    diff_num = s2 * c1 - s1 * c2  # (h2 - h1) in cents = diff_num / (c1 * c2)
    has1, has2 = c1 > 0, c2 > 0
    return agg.select(
        "category",
        F.when(has1, round_ratio(s1, c1 * F.lit(100), 2)).alias("avg_monthly_revenue_h1"),
        F.when(has2, round_ratio(s2, c2 * F.lit(100), 2)).alias("avg_monthly_revenue_h2"),
        F.when(has1 & has2, round_ratio(diff_num, c1 * c2 * F.lit(100), 2)).alias("absolute_growth"),
        F.when(has1 & has2 & (s1 != 0), round_ratio(diff_num, c2 * s1, 2)).alias("growth_rate"))


def category_momentum(cat: DataFrame) -> DataFrame:
    """Mean change between successive observed months (gaps skipped)."""
    monthly = _monthly_cents(cat)
    w = Window.partitionBy("category").orderBy("month")
    changes = monthly.withColumn("change", F.col("cents") - F.lag("cents").over(w))
    agg = changes.groupBy("category").agg(F.sum("change").alias("_s"), F.count("change").alias("_n"))
    return agg.where(F.col("_n") > 0).select(
        "category", round_ratio(F.col("_s"), F.col("_n") * F.lit(100), 2).alias("avg_monthly_change"))


def season(month: Column) -> Column:
    return (F.when(month.isin(12, 1, 2), "Winter").when(month.isin(3, 4, 5), "Spring")
            .when(month.isin(6, 7, 8), "Summer").otherwise("Autumn"))


def category_seasonality(cat: DataFrame) -> DataFrame:
    agg = cat.groupBy("category", season(F.month("order_date")).alias("season")).agg(
        F.sum(cents("revenue")).alias("_cents"),
        F.count("revenue").alias("_days"))
    return agg.select("category", "season",
                      round_ratio(F.col("_cents"), F.col("_days") * F.lit(100), 2).alias("avg_revenue"))


def category_scorecard(cat: DataFrame, cutoff: dt.date = GROWTH_CUTOFF) -> DataFrame:
    """Ranking, promotion split, activity, growth and momentum per category."""
    base = cat.groupBy("category").agg(
        _sum_of_2dp("revenue").alias("total_revenue"),
        F.sum("units_sold").alias("total_units_sold"),
        round_ratio(F.sum("promo_units_sold"), F.sum("units_sold"), 2).alias("promo_unit_ratio"),
        F.count_distinct("order_date").alias("active_days"))
    growth = category_growth(cat, cutoff).select(F.col("category").alias("_g"), "growth_rate")
    momentum = category_momentum(cat).select(F.col("category").alias("_m"), "avg_monthly_change")
    # Categories are few (one row each); NULL is a category of its own, hence null-safe keys.
    return (base.join(growth, base["category"].eqNullSafe(growth["_g"]), "left")
            .join(momentum, base["category"].eqNullSafe(momentum["_m"]), "left")
            .select("category", "total_revenue", "total_units_sold", "promo_unit_ratio", "active_days",
                    "growth_rate", "avg_monthly_change"))


# -- item report ----------------------------------------------------------------------

def star_products(prod: DataFrame, k: int = TOP_K) -> DataFrame:
    agg = prod.groupBy("category", "item_name_en").agg(
        F.sum(cents("revenue")).alias("_rev"), F.sum("units_sold").alias("total_units"))
    top = agg.orderBy(F.col("_rev").desc(), F.col("category").asc_nulls_last(),
                      F.col("item_name_en").asc_nulls_last()).limit(k)
    return top.select("category", "item_name_en", round_ratio(F.col("_rev"), F.lit(100), 2).alias("total_revenue"),
                      "total_units")


def product_promo_dependence(prod: DataFrame) -> DataFrame:
    return prod.groupBy("item_name_en", "category").agg(
        _mean_of_3dp("promo_unit_share").alias("promo_dependency"),
        _sum_of_2dp("revenue").alias("total_revenue"))


def price_volume_positioning(prod: DataFrame) -> DataFrame:
    return prod.groupBy("category", "item_name_en").agg(
        _mean_of_3dp("avg_unit_price").alias("avg_price"),
        F.sum("units_sold").alias("total_units"))


# -- customers ------------------------------------------------------------------------

def customer_segments(customers: DataFrame) -> DataFrame:
    return customers.groupBy("is_returning_customer").agg(
        F.count(F.lit(1)).alias("num_customers"), long_mean("total_purchases").alias("avg_purchases"))


def returning_rate(customers: DataFrame) -> DataFrame:
    agg = customers.agg(F.count_if(F.col("is_returning_customer")).alias("returning_customers"),
                        F.count(F.lit(1)).alias("total_customers"))
    return agg.select("returning_customers", "total_customers",
                      F.when(F.col("total_customers") > 0,
                             F.col("returning_customers") / F.col("total_customers"))
                      .alias("returning_customer_rate"))


def new_customer_cohorts(customers: DataFrame) -> DataFrame:
    return customers.groupBy(F.date_trunc("month", "first_purchase_date").alias("first_purchase_month")).agg(
        F.count(F.lit(1)).alias("new_customers"))


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again in each later month."""
    def number(month):
        return F.year(month) * 12 + F.month(month)

    month = F.date_trunc("month", "time_order_received_utc")
    # A customer's months are few, whatever the number of orders, and are gathered within map tasks first.
    months = purchases.groupBy("customer_key").agg(F.collect_set(month).alias("_months"))
    active = (months.select(F.array_min("_months").alias("first_purchase_month"), F.explode("_months").alias("_month"))
              .groupBy("first_purchase_month", (number(F.col("_month")) - number(F.col("first_purchase_month"))).cast("long")
                       .alias("months_since_first")).agg(F.count(F.lit(1)).alias("active_customers")))
    everyone = F.max("active_customers").over(Window.partitionBy("first_purchase_month"))  # all are active in the first month
    return active.withColumn("cohort_customers", everyone).select(
        "first_purchase_month", "months_since_first", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention_rate"))


# -- sketches and mining ----------------------------------------------------------------

# HyperLogLog register count exponent: about 0.8% standard error, and exact
# counting (coupon mode) while a day has only a few hundred customers.
HLL_LG_K = 14
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_customers(purchases: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Orders per UTC day and an HLL estimate of distinct customers that day.
    Sketches merge map-side, so a hot customer or day costs no extra shuffle."""
    agg = purchases.groupBy(F.to_date("time_order_received_utc").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.hll_sketch_agg("customer_key", lg_k).alias("_sketch"))
    return agg.select("order_date", "orders",
                      F.hll_sketch_estimate("_sketch").cast("long").alias("approx_customers"))


def basket_value_quantiles(purchases: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of recorded basket value per month."""
    valued = purchases.where(F.col("total_basket_value").isNotNull())
    agg = valued.groupBy(F.date_format("time_order_received_utc", "yyyy-MM").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("total_basket_value", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return agg.select("order_month", "orders", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def frequent_itemsets(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Sets of two or more items contained in at least ceil(min_share * N) of the
    N orders, mined with Spark's distributed FP-growth."""
    import math
    from fractions import Fraction

    from pyspark.ml.fpm import FPGrowth

    baskets = (lines.where(F.col("item_key").isNotNull()).groupBy("purchase_key")
               .agg(F.collect_set("item_key").alias("items")))
    n = baskets.count()
    if n == 0:
        return lines.sparkSession.createDataFrame([], "itemset string, size bigint, support_orders bigint")
    min_count = math.ceil(Fraction(str(min_share)) * n)
    # FP-growth keeps sets with freq >= ceil(minSupport * n); aim between counts.
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n).fit(baskets)
    sets = model.freqItemsets.where(F.size("items") >= 2)
    return sets.select(F.array_join(F.array_sort("items"), ",").alias("itemset"),
                       F.size("items").cast("long").alias("size"),
                       F.col("freq").cast("long").alias("support_orders"))

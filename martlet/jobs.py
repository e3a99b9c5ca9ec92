"""Runnable jobs: each takes a session and the folder holding the raw feeds
(``<feed>.parquet`` and ``<feed>_next.parquet`` for item_logs, promotions and
purchase_logs) and returns its result as a DataFrame.

Jobs over "the built mart" reuse the tables built from the same inputs that are
already stored in the session's catalog, and build those they read otherwise.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators import baskets as BK
from martlet.operators import incremental as INC
from martlet.operators import temporal as TM
from martlet.plans import analyses as A
from martlet.plans import mart as MT
from martlet.plans import models as M
from martlet.plans import pricing as PR
from martlet.plans import quality as Q
from martlet.plans import reports as R
from martlet.plans import validation as V
from martlet.session import configure
from martlet.sources.raw import BOTH, FEEDS, FIRST, RawFeeds, delivery_paths, read_source


def _staged(spark: SparkSession, source_dir: str, deliveries=FIRST) -> MT.Staged:
    configure(spark)
    return MT.stage(RawFeeds.load(spark, source_dir, deliveries))


def _locations(spark: SparkSession, source_dir: str) -> MT.MartLocations:
    configure(spark)
    return MT.MartLocations(spark, source_dir)


# -- loading -----------------------------------------------------------------------

def ingest_raw_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all six raw deliveries into stored tables; rows staged per raw table."""
    locs = _locations(spark, source_dir)
    mart = locs.fresh("staged")
    staging = {"item_logs": MT.stg_item_logs, "promotions": MT.stg_promos,
               "purchase_logs": MT.stg_purchase_logs}
    parts = []
    for feed in FEEDS:
        for suffix in BOTH:
            name = f"{feed}{suffix}"
            raw = read_source(spark, feed, delivery_paths(source_dir, feed, (suffix,)))
            written = mart.write(name, staging[feed](raw))
            parts.append(written.agg(F.count(F.lit(1)).alias("rows_staged"))
                         .select(F.lit(name).alias("table_name"), "rows_staged"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_mart_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the whole mart from the first delivery; the category report."""
    locs = _locations(spark, source_dir)
    mart = MT.build_full(spark, locs.feeds(FIRST), locs.mart("first"))
    return mart.read("rep_category_performance")


def full_mart_rebuild_combined(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the whole mart from both deliveries appended; the item report."""
    locs = _locations(spark, source_dir)
    mart = MT.build_full(spark, locs.feeds(BOTH), locs.mart("combined"))
    return mart.read("rep_item_performance")


def incremental_mart_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the second delivery on top of the first-delivery build; row counts."""
    locs = _locations(spark, source_dir)
    store = locs.fresh("loaded").start_from(locs.first_mart(), MT.TABLES)
    MT.load_incremental(spark, locs.feeds(BOTH), store)
    return MT.table_row_counts(spark, store)


def rerun_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop the incremental load after the order fact is stored, run it again
    from the start, then once more to the end; row counts of the stored tables."""
    locs = _locations(spark, source_dir)
    store = locs.fresh("rerun").start_from(locs.first_mart(), MT.TABLES)
    feeds = locs.feeds(BOTH)
    MT.load_incremental(spark, feeds, store, until="fct_purchases")
    MT.load_incremental(spark, feeds, store)
    MT.load_incremental(spark, feeds, store)
    return MT.table_row_counts(spark, store)


def full_vs_incremental_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that differ between the incrementally loaded mart and a full rebuild."""
    locs = _locations(spark, source_dir)
    return MT.table_differences(spark, locs.incremental_mart(), locs.combined_mart())


def mart_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring what the incremental loads skipped (late and re-sent orders, late item
    logs) into a copy of the stored tables; per order day, what that changed."""
    locs = _locations(spark, source_dir)
    mart = locs.fresh("repaired").start_from(locs.incremental_mart(), MT.TABLES)
    before = mart.write("daily_totals_before", MT.daily_totals(mart))
    feeds = MT.corrected_feeds(locs.feeds(FIRST), locs.feeds(("_next",)))
    orders = mart.write("corrected_orders", feeds.purchase_logs)  # merged once for all models that read them
    MT.repair(spark, replace(feeds, purchase_logs=orders), mart)
    mart.drop("corrected_orders")
    return MT.daily_changes(before, MT.daily_totals(mart))


# -- models -------------------------------------------------------------------------

def stg_item_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).item_logs


def stg_promos(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).promos


def stg_purchase_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).purchases


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.dim_customer(_staged(spark, source_dir).purchases)


def dim_item_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.dim_item_history(_staged(spark, source_dir).item_logs)


def dim_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.dim_item(M.dim_item_history(_staged(spark, source_dir).item_logs))


def dim_promo(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.dim_promo(_staged(spark, source_dir).promos, M.DEFAULT_AS_OF)


def fct_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return M.fct_purchases(s.purchases, M.dim_promo(s.promos, M.DEFAULT_AS_OF),
                           M.dim_customer(s.purchases))


def fct_purchases_items(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return M.fct_purchases_items(s.purchases, M.dim_item_history(s.item_logs),
                                 M.dim_promo(s.promos, M.DEFAULT_AS_OF))


def rep_category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _locations(spark, source_dir).first_mart()
    return R.rep_category_performance(store.read("fct_purchases_items"), store.read("fct_purchases"),
                                      store.read("dim_item"))


def rep_item_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _locations(spark, source_dir).first_mart()
    return R.rep_item_performance(store.read("fct_purchases_items"), store.read("fct_purchases"),
                                  store.read("dim_item"))


# -- incremental tables -------------------------------------------------------------

def _incremental_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return _locations(spark, source_dir).incremental_mart().read(name)


def dim_item_history_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    return _incremental_table(spark, source_dir, "dim_item_history")


def dim_item_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    return _incremental_table(spark, source_dir, "dim_item")


def dim_promo_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    return _incremental_table(spark, source_dir, "dim_promo")


def fct_purchases_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    return _incremental_table(spark, source_dir, "fct_purchases")


def fct_purchases_items_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    return _incremental_table(spark, source_dir, "fct_purchases_items")


def rep_category_performance_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    return _incremental_table(spark, source_dir, "rep_category_performance")


def rep_item_performance_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    return _incremental_table(spark, source_dir, "rep_item_performance")


def item_dimension_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert every item of the catalog recomputed over the full history
    (both deliveries, late logs included) into the stored catalog."""
    locs = _locations(spark, source_dir)
    stored = locs.first_mart().read("dim_item")
    history = M.dim_item_history(_staged(spark, source_dir, BOTH).item_logs)
    refreshed = INC.merge_by_key(stored, M.dim_item(history), "item_key")
    return locs.fresh("item_refresh").write("dim_item", refreshed)


# -- checks over the built mart ------------------------------------------------------

def _built_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The first-delivery mart's stored tables plus the staging results."""
    locs = _locations(spark, source_dir)
    store = locs.first_mart()
    s = MT.stage(locs.feeds(FIRST), publish=False)
    tables = {"stg_item_logs": s.item_logs, "stg_promos": s.promos, "stg_purchase_logs": s.purchases}
    tables.update({name: store.read(name) for name in MT.TABLES})
    return tables


def _mart(spark: SparkSession, source_dir: str):
    return _locations(spark, source_dir).first_mart()


def _counted_nulls(spark: SparkSession, source_dir: str) -> dict[str, dict[str, int]]:
    """The NULLs of each column of the stored tables, counted while these were written."""
    mart = _mart(spark, source_dir)
    found = {name: mart.null_rows(name) for name in MT.TABLES}
    return {name: counts for name, counts in found.items() if counts is not None}


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.quality_report(_built_tables(spark, source_dir), _counted_nulls(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_not_null(_built_tables(spark, source_dir), counted=_counted_nulls(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_unique(_built_tables(spark, source_dir))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_accepted_values(_mart(spark, source_dir).read("dim_item_history"))


def check_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_relationship(_built_tables(spark, source_dir))


def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    locs = _locations(spark, source_dir)
    feeds = locs.feeds(FIRST)
    t = _built_tables(spark, source_dir)
    tables = {"item_logs": feeds.item_logs, "promotions": feeds.promotions,
              "purchase_logs": feeds.purchase_logs}
    tables.update({n: t[n] for n in MT.STAGING})
    tables.update({n: t[n] for n in MT.TABLES})
    return V.row_counts(tables)


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    locs = _locations(spark, source_dir)
    feeds = locs.feeds(FIRST)
    store = locs.first_mart()
    return V.duplicate_keys([
        ("item_logs", feeds.item_logs, "log_item_id"),
        ("purchase_logs", feeds.purchase_logs, "purchase_key"),
        ("dim_item_history", store.read("dim_item_history"), "item_history_key"),
        ("dim_item", store.read("dim_item"), "item_key"),
        ("dim_promo", store.read("dim_promo"), "promo_key"),
        ("fct_purchases", store.read("fct_purchases"), "purchase_key"),
        ("fct_purchases_items", store.read("fct_purchases_items"), "purchase_item_key"),
    ])


def distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    locs = _locations(spark, source_dir)
    feeds = locs.feeds(FIRST)
    store = locs.first_mart()
    orders, lines = store.read("fct_purchases"), store.read("fct_purchases_items")
    return V.distinct_counts([
        ("item_logs", feeds.item_logs, "log_item_id"),
        ("item_logs", feeds.item_logs, "item_key"),
        ("dim_item", store.read("dim_item"), "item_key"),
        ("dim_promo", store.read("dim_promo"), "promo_key"),
        ("fct_purchases", orders, "purchase_key"),
        ("fct_purchases", orders, "customer_key"),
        ("fct_purchases_items", lines, "purchase_key"),
        ("fct_purchases_items", lines, "item_key"),
    ])


def order_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace every order's basket entries to their priced lines."""
    locs = _locations(spark, source_dir)
    s = MT.stage(locs.feeds(FIRST), publish=False)
    return V.order_trace(s.purchases, locs.first_mart().read("fct_purchases_items"))


def item_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace every item's catalog values back to their logs."""
    mart = _mart(spark, source_dir)
    return V.item_trace(mart.read("dim_item_history"), mart.read("dim_item"))


def vat_rate_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.vat_rate_values(_mart(spark, source_dir).read("dim_item_history"))


def missing_price_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.missing_price_versions(_mart(spark, source_dir).read("dim_item_history"))


def history_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.history_key_collisions(_mart(spark, source_dir).read("dim_item_history"))


def price_class_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.price_class_counts(_mart(spark, source_dir).read("dim_item_history"))


def promo_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.promo_order_counts(_mart(spark, source_dir).read("fct_purchases"))


def current_version_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.current_version_audit(_mart(spark, source_dir).read("dim_item_history"))


def latest_valid_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.latest_valid_price(_mart(spark, source_dir).read("dim_item_history"))


def unbranded_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.unbranded_items(_mart(spark, source_dir).read("dim_item"))


def positive_price_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.positive_price_items(_mart(spark, source_dir).read("dim_item"))


def orphan_count(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _mart(spark, source_dir)
    return V.orphan_count(m.read("fct_purchases"), m.read("dim_customer"),
                          m.read("fct_purchases_items"), m.read("dim_item"))


def basket_list_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _mart(spark, source_dir)
    return V.basket_list_orphans(m.read("fct_purchases"), m.read("dim_item"))


def late_order_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Second-delivery orders an incremental load skips, as re-sent or late."""
    stored = _mart(spark, source_dir).read("fct_purchases")
    return V.late_order_audit(stored, _staged(spark, source_dir, ("_next",)).purchases)


def reconcile_gross(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _mart(spark, source_dir)
    return V.reconcile_gross(m.read("fct_purchases"), m.read("fct_purchases_items"))


def reconcile_discounted(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _mart(spark, source_dir)
    return V.reconcile_discounted(m.read("fct_purchases"), m.read("fct_purchases_items"),
                                  m.read("dim_promo"))


# -- analyses -------------------------------------------------------------------------

def _orders(spark, source_dir):
    return _mart(spark, source_dir).read("fct_purchases")


def _cat(spark, source_dir):
    return _mart(spark, source_dir).read("rep_category_performance")


def _prod(spark, source_dir):
    return _mart(spark, source_dir).read("rep_item_performance")


def _customers(spark, source_dir):
    return _mart(spark, source_dir).read("dim_customer")


def daily_delivery_area(spark, source_dir):
    return A.daily_delivery_area(_orders(spark, source_dir))


def daily_item_sales(spark, source_dir):
    m = _mart(spark, source_dir)
    return A.daily_item_sales(m.read("fct_purchases_items"), m.read("fct_purchases"), m.read("dim_item"))


def daily_promo_units(spark, source_dir):
    m = _mart(spark, source_dir)
    return A.daily_promo_units(m.read("fct_purchases_items"), m.read("fct_purchases"))


def promo_adoption(spark, source_dir):
    return A.promo_adoption(_orders(spark, source_dir))


def customer_retention(spark, source_dir):
    return A.customer_retention(_orders(spark, source_dir))


def daily_fee_ratio(spark, source_dir):
    return A.daily_fee_ratio(_orders(spark, source_dir))


def monthly_revenue(spark, source_dir):
    return A.monthly_revenue(_orders(spark, source_dir))


def daily_courier_cost(spark, source_dir):
    return A.daily_courier_cost(_orders(spark, source_dir))


def category_ranking(spark, source_dir):
    return A.category_ranking(_cat(spark, source_dir))


def category_promo_dependence(spark, source_dir):
    return A.category_promo_dependence(_cat(spark, source_dir))


def category_promo_split(spark, source_dir):
    return A.category_promo_split(_cat(spark, source_dir))


def category_star_fragile(spark, source_dir):
    return A.category_star_fragile(_cat(spark, source_dir))


def category_growth(spark, source_dir):
    return A.category_growth(_cat(spark, source_dir))


def category_momentum(spark, source_dir):
    return A.category_momentum(_cat(spark, source_dir))


def category_seasonality(spark, source_dir):
    return A.category_seasonality(_cat(spark, source_dir))


def category_scorecard(spark, source_dir):
    return A.category_scorecard(_cat(spark, source_dir))


def star_products(spark, source_dir):
    return A.star_products(_prod(spark, source_dir))


def product_promo_dependence(spark, source_dir):
    return A.product_promo_dependence(_prod(spark, source_dir))


def price_volume_positioning(spark, source_dir):
    return A.price_volume_positioning(_prod(spark, source_dir))


def co_purchase_pairs(spark, source_dir):
    m = _mart(spark, source_dir)
    return A.co_purchase_pairs(m.read("fct_purchases_items"), m.read("dim_item"))


def customer_segments(spark, source_dir):
    return A.customer_segments(_customers(spark, source_dir))


def returning_rate(spark, source_dir):
    return A.returning_rate(_customers(spark, source_dir))


def new_customer_cohorts(spark, source_dir):
    return A.new_customer_cohorts(_customers(spark, source_dir))


def cohort_retention(spark, source_dir):
    return A.cohort_retention(_staged(spark, source_dir).purchases)


def promo_effect_by_discount(spark, source_dir):
    m = _mart(spark, source_dir)
    return PR.promo_effect_by_discount(m.read("fct_purchases"), m.read("fct_purchases_items"), m.read("dim_item_history"), m.read("dim_promo"))


def unpriced_sales_audit(spark, source_dir):
    return PR.unpriced_sales_audit(_staged(spark, source_dir).purchases, _mart(spark, source_dir).read("dim_item_history"))


def category_discount_cost(spark, source_dir):
    m = _mart(spark, source_dir)
    return PR.category_discount_cost(_staged(spark, source_dir).purchases, m.read("dim_item_history"), m.read("dim_item"), m.read("dim_promo"))


def category_restatement(spark, source_dir):
    m = _mart(spark, source_dir)
    return PR.category_restatement(m.read("fct_purchases_items"), m.read("dim_item_history"), m.read("dim_item"))


def promo_acquired_customers(spark, source_dir):
    return PR.promo_acquired_customers(_orders(spark, source_dir))


def price_period_sales(spark, source_dir):
    return PR.price_period_sales(_staged(spark, source_dir).purchases, _mart(spark, source_dir).read("dim_item_history"))


def flagged_customer_counts(spark, source_dir):
    return A.flagged_customer_counts(_orders(spark, source_dir))


def customer_value_summary(spark, source_dir):
    return A.customer_value_summary(_orders(spark, source_dir))


def approx_daily_distinct_customers(spark, source_dir):
    return A.approx_daily_distinct_customers(_staged(spark, source_dir).purchases)


def basket_value_quantiles(spark, source_dir):
    return A.basket_value_quantiles(_staged(spark, source_dir).purchases)


def frequent_itemsets(spark, source_dir):
    return A.frequent_itemsets(_mart(spark, source_dir).read("fct_purchases_items"))


# -- the building blocks on the store's own tables ------------------------------------

def explode_basket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every basket entry of every order, in basket position."""
    s = _staged(spark, source_dir)
    return BK.explode_basket(s.purchases, ["purchase_key", "time_order_received_utc"], with_position=True)


def asof_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every basket entry with the latest positive list price in force at order
    time; NULL when the item had none yet (a left as-of join)."""
    s = _staged(spark, source_dir)
    entries = BK.explode_basket(s.purchases, ["purchase_key", "time_order_received_utc"], with_position=True)
    return TM.asof_join(entries, M.price_periods(M.dim_item_history(s.item_logs)), "item_key",
                        "time_order_received_utc", how="left")


def interval_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every (basket entry, promotion window running at order time) pair."""
    s = _staged(spark, source_dir)
    entries = BK.explode_basket(s.purchases, ["purchase_key", "time_order_received_utc"], with_position=True)
    promo = M.dim_promo(s.promos, M.DEFAULT_AS_OF).select(
        "item_key", "promo_key", "promo_start_utc", "promo_end_utc", "discount_in_percentage")
    return TM.interval_join(entries, promo, "item_key", "time_order_received_utc",
                            "promo_start_utc", "promo_end_utc")


def scd2_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per item, the periods in which each positive list price was the latest one."""
    s = _staged(spark, source_dir)
    periods = M.price_periods(M.dim_item_history(s.item_logs))
    return periods.select("item_key", "price_including_vat", F.col("_from").alias("valid_from_utc"),
                          F.col("_to").alias("valid_to_utc"))


def latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest log of every item, in version order, as it was logged."""
    s = _staged(spark, source_dir)
    logs = s.item_logs.withColumn(
        "price_including_vat", M.P.payload_price(M.P.parsed_payload("payload_json"))).withColumnRenamed(
        "time_log_created_utc", "valid_from_utc")
    return TM.latest_per_key(logs, "item_key", M.version_rank(),
                             ["log_item_id", "valid_from_utc", "price_including_vat", "payload_json"])


def pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often every pair of items shares an order (all pairs, not only the top)."""
    lines = _mart(spark, source_dir).read("fct_purchases_items")
    return BK.pair_counts(lines, "purchase_key", "item_key").select(
        F.col("item_key_a").alias("item_a_key"), F.col("item_key_b").alias("item_b_key"),
        F.col("count").alias("times_bought_together"))


def merge_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders with the second delivery upserted by purchase_key, so
    re-sent orders carry their corrected values."""
    first = _staged(spark, source_dir).purchases
    second = _staged(spark, source_dir, ("_next",)).purchases
    return INC.merge_by_key(first, second, "purchase_key")


def rows_after_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders of the second delivery strictly newer than the first delivery's newest."""
    newest = INC.watermark_value(_staged(spark, source_dir).purchases.select(F.unix_micros("time_order_received_utc").alias("t")), "t")
    second = RawFeeds.load(spark, source_dir, ("_next",)).purchase_logs
    return INC.logs_after(second, MT.stg_purchase_logs, "time_order_received_utc", newest)


def rows_with_new_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promotion windows of the second delivery whose key the first does not hold."""
    first = M.dim_promo(_staged(spark, source_dir).promos, M.DEFAULT_AS_OF)
    second = M.dim_promo(_staged(spark, source_dir, ("_next",)).promos, M.DEFAULT_AS_OF)
    return INC.rows_with_new_keys(second, first, "promo_key")

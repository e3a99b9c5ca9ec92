"""The whole mart on a store small enough to work out by hand."""

import datetime as dt
import uuid

import pytest

from martlet import jobs
from martlet.plans import analyses as A
from martlet.plans import models as M
from martlet.plans import validation as V
from martlet.plans.staging import stg_purchase_logs
from tests import small_store


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_promo_dimension(spark):
    promo = M.dim_promo(small_store.feeds(spark).promotions, dt.datetime(2023, 2, 11)).first()
    assert promo["promo_key"] == "A_20230210_20230212"
    assert promo["promo_length_days"] == 2 and promo["is_current_promo"] is True


DAYS = [dt.date(2023, 1, 15), dt.date(2023, 2, 10), dt.date(2023, 2, 12), dt.date(2023, 3, 5), dt.date(2023, 3, 6)]

# Results worked out by hand from the five orders, each with the table it is asked of.
ANSWERS = [
    (A.daily_delivery_area, "fct_purchases", [(d, 1, 1000.0, 1000) for d in DAYS]),
    (A.daily_fee_ratio, "fct_purchases", [*((d, 0.5, 3.0, 5.0, 0.7) for d in DAYS[:3]), (DAYS[3], 0.5, 3.0, 3.5, 1.0), (DAYS[4], 0.5, 3.0, 0.0, None)]),
    (A.daily_courier_cost, "fct_purchases", [(d, 3.0) for d in DAYS]),
    (A.promo_adoption, "fct_purchases", [(3, 1, 0.33)]),
    (A.customer_retention, "fct_purchases", [(3, 2)]),
    (A.flagged_customer_counts, "fct_purchases", [(2, 1)]),
    (V.promo_order_counts, "fct_purchases", [(False, 4), (True, 1)]),
    (A.category_ranking, "rep_category_performance", [("Chocolate", 14.0, 6, 4), ("Crisps", 4.0, 4, 2)]),
    (A.category_promo_dependence, "rep_category_performance", [("Chocolate", 14.0, 0.25, 0.25), ("Crisps", 4.0, 0.5, 0.5)]),
    (A.category_promo_split, "rep_category_performance", [("Chocolate", 1, 5, 0.17), ("Crisps", 3, 1, 0.75)]),
    (A.category_star_fragile, "rep_category_performance", [("Chocolate", 14.0, 0.25, 4), ("Crisps", 4.0, 0.5, 2)]),
    (A.category_growth, "rep_category_performance", [("Chocolate", 4.67, None, None, None), ("Crisps", 2.0, None, None, None)]),
    (lambda cat: A.category_growth(cat, dt.date(2023, 2, 1)), "rep_category_performance",
     [("Chocolate", 4.0, 5.0, 1.0, 0.25), ("Crisps", 1.0, 3.0, 2.0, 2.0)]),
    (A.category_seasonality, "rep_category_performance", [("Chocolate", "Spring", 2.5), ("Chocolate", "Winter", 3.83), ("Crisps", "Winter", 2.0)]),
    (A.star_products, "rep_item_performance", [("Chocolate", "A en", 14.0, 6), ("Crisps", "B en", 4.0, 4)]),
    (A.product_promo_dependence, "rep_item_performance", [("A en", "Chocolate", 0.25, 14.0), ("B en", "Crisps", 0.5, 4.0)]),
    (A.price_volume_positioning, "rep_item_performance", [("Chocolate", "A en", 2.38, 6), ("Crisps", "B en", 1.0, 4)]),
    (A.customer_segments, "dim_customer", [(False, 1, 1.0), (True, 2, 2.0)]),
    (A.returning_rate, "dim_customer", [(2, 3, 2 / 3)]),
    (A.new_customer_cohorts, "dim_customer", [(dt.datetime(2023, m, 1), 1) for m in (1, 2, 3)]),
    (V.vat_rate_values, "dim_item_history", [(19,)]),
    (V.missing_price_versions, "dim_item_history", [("L2", "A", dt.datetime(2023, 2, 1, 8))]),
    (V.price_class_counts, "dim_item_history", [("missing", 1), ("negative", 1), ("positive", 3), ("zero", 1)]),
    (V.current_version_audit, "dim_item_history", [("negative", 1), ("positive", 1), ("zero", 1)]),
    (V.latest_valid_price, "dim_item_history", [("A", 2.5, dt.datetime(2023, 2, 1, 8)), ("B", 1.0, dt.datetime(2023, 1, 1, 8))]),
    (V.positive_price_items, "dim_item", [("A", "A en", "Chocolate", 2.5), ("B", "B en", "Crisps", 1.0)]),
    (V.unbranded_items, "dim_item", [("B", "B en", "Crisps", dt.datetime(2023, 1, 1, 8))]),
]


def test_ingested_rows(spark, tmp_path):
    second = small_store.feeds(spark, logs=small_store.LOGS[:2], promos=[], orders=small_store.ORDERS[:3])
    folder = small_store.write_feeds(spark, str(tmp_path), small_store.feeds(spark), second)
    assert rows(jobs.ingest_raw_feeds(spark, folder), "table_name", "rows_staged") == [
        ("item_logs", 6), ("item_logs_next", 2), ("promotions", 1), ("promotions_next", 0), ("purchase_logs", 5), ("purchase_logs_next", 3)]

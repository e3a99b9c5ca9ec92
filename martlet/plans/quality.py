"""The mart's declared data tests: not-null, unique, accepted values and
relationships, plus a report of every test's failure count.

Each check returns offending rows (or counts) as a DataFrame; the tables are
scanned once per kind of test, and only result rows ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.plans import models as M
from martlet.plans import reports as R

MODEL_COLUMNS = {
    "stg_item_logs": ["log_item_id", "item_key", "time_log_created_utc", "payload_json"],
    "stg_promos": ["promo_start_date", "promo_end_date", "item_key", "promo_type",
                   "discount_in_percentage"],
    "stg_purchase_logs": ["time_order_received_utc", "purchase_key", "customer_key",
                          "delivery_distance_line_meters", "service_fee", "courier_base_fee",
                          "total_basket_value", "item_basket_description"],
    "dim_customer": ["customer_key", "first_purchase_date", "last_purchase_date",
                     "total_purchases", "is_returning_customer"],
    "dim_item_history": M.HISTORY_COLUMNS,
    "dim_item": M.ITEM_COLUMNS,
    "dim_promo": M.PROMO_COLUMNS,
    "fct_purchases": M.ORDER_COLUMNS,
    "fct_purchases_items": M.LINE_COLUMNS,
    "rep_category_performance": R.CATEGORY_REPORT_COLUMNS,
    "rep_item_performance": R.ITEM_REPORT_COLUMNS,
}

# Columns that carry no not-null test.
NULLABLE = {
    "stg_item_logs": {"payload_json"},
    "stg_promos": {"promo_type"},
    "stg_purchase_logs": {"delivery_distance_line_meters", "service_fee", "courier_base_fee",
                          "total_basket_value", "item_basket_description"},
    "dim_item_history": {"price_including_vat", "valid_to_utc", "time_item_created_in_source_utc",
                         "weight_in_grams", "payload_json"},
    "fct_purchases_items": {"discount_in_percentage"},
}

NOT_NULL_TESTS = [(m, c) for m, cols in MODEL_COLUMNS.items() for c in cols
                  if c not in NULLABLE.get(m, set())]

UNIQUE_TESTS = [
    ("stg_purchase_logs", "purchase_key"),
    ("dim_customer", "customer_key"),
    ("dim_item_history", "item_history_key"),
    ("dim_item", "item_key"),
    ("dim_promo", "promo_key"),
    ("fct_purchases", "purchase_key"),
    ("fct_purchases_items", "purchase_item_key"),
    ("rep_category_performance", "category_date_key"),
    ("rep_item_performance", "item_date_key"),
]

# The accepted price classes of the item history.
PRICE_CLASSES = ["missing", "negative", "positive", "zero"]
ACCEPTED_VALUES_TESTS = [("dim_item_history", "price_type", PRICE_CLASSES)]

# (child model, child column, parent model, parent column)
RELATIONSHIP_TESTS = [
    ("dim_promo", "item_key", "dim_item", "item_key"),
    ("fct_purchases", "customer_key", "dim_customer", "customer_key"),
    ("fct_purchases_items", "item_key", "dim_item", "item_key"),
    ("fct_purchases_items", "purchase_key", "fct_purchases", "purchase_key"),
    ("rep_item_performance", "item_key", "dim_item", "item_key"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(tables: dict[str, DataFrame], tests=NOT_NULL_TESTS,
                   counted: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """NULL rows per tested column: one aggregate per table for all its columns.

    ``counted`` has the counts of tables that needn't be read for this.
    """
    known = [(m, c, counted[m][c]) for m, c in tests if m in (counted or {})]
    parts = []
    if known:
        spark = next(iter(tables.values())).sparkSession
        parts.append(spark.createDataFrame(known, "model string, column_name string, null_rows long"))
    for model in dict.fromkeys(m for m, _ in tests if m not in (counted or {})):
        cols = [c for m, c in tests if m == model]
        counts = tables[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows"))
            for c in cols])).alias("_t"))
        parts.append(stacked.select(F.lit(model).alias("model"), "_t.column_name", "_t.null_rows"))
    return _union(parts)


def check_unique(tables: dict[str, DataFrame], tests=UNIQUE_TESTS) -> DataFrame:
    """Non-NULL key values that occur more than once, with their counts."""
    parts = []
    for model, col in tests:
        dup = (tables[model].where(F.col(col).isNotNull()).groupBy(col).count()
               .where(F.col("count") > 1))
        parts.append(dup.select(F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                                F.col(col).cast("string").alias("key_value"),
                                F.col("count").alias("occurrences")))
    return _union(parts)


def check_accepted_values(history: DataFrame, col: str = "price_type",
                          values: list[str] = PRICE_CLASSES) -> DataFrame:
    """Distinct non-NULL values outside the accepted list, with their counts."""
    bad = history.where(F.col(col).isNotNull() & ~F.col(col).isin(values))
    return bad.groupBy(F.col(col).alias(col)).agg(F.count(F.lit(1)).alias("occurrences"))


def check_relationship(tables: dict[str, DataFrame], tests=RELATIONSHIP_TESTS) -> DataFrame:
    """Non-NULL child keys with no equal parent key, with their child row counts."""
    parts = []
    for child, col, parent, pcol in tests:
        keys = tables[parent].select(F.col(pcol).alias(col)).distinct()
        orphans = (tables[child].where(F.col(col).isNotNull()).join(keys, col, "left_anti")
                   .groupBy(col).agg(F.count(F.lit(1)).alias("child_rows")))
        parts.append(orphans.select(F.lit(child).alias("model"), F.lit(col).alias("column_name"),
                                    F.col(col).alias("key_value"), "child_rows"))
    return _union(parts)


def quality_report(tables: dict[str, DataFrame], counted: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """Every declared test with its failure count (0 when it passes)."""
    nn = check_not_null(tables, counted=counted).select("model", "column_name", F.lit("not_null").alias("test"),
                                       F.col("null_rows").alias("failures"))
    parts = [nn]
    for model, col in UNIQUE_TESTS:
        dup = (tables[model].where(F.col(col).isNotNull()).groupBy(col).count()
               .where(F.col("count") > 1))
        parts.append(dup.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(model).alias("model"), F.lit(col).alias("column_name"),
            F.lit("unique").alias("test"), "failures"))
    for model, col, values in ACCEPTED_VALUES_TESTS:
        bad = tables[model].where(F.col(col).isNotNull() & ~F.col(col).isin(values))
        parts.append(bad.select(col).distinct().agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(model).alias("model"), F.lit(col).alias("column_name"),
            F.lit("accepted_values").alias("test"), "failures"))
    for child, col, parent, pcol in RELATIONSHIP_TESTS:
        keys = tables[parent].select(F.col(pcol).alias(col)).distinct()
        orphans = tables[child].where(F.col(col).isNotNull()).join(keys, col, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(child).alias("model"), F.lit(col).alias("column_name"),
            F.lit("relationships").alias("test"), "failures"))
    return _union(parts).withColumn("failures", F.col("failures").cast("long"))

"""Order baskets: unnesting, per-order totals and co-purchase pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.parsing import basket_entries, strict_long


def explode_basket(orders: DataFrame, keep: list[str], basket: str = "item_basket_description",
                   with_position: bool = False) -> DataFrame:
    """One row per basket entry: ``keep`` columns plus item_key and item_count.

    NULL, empty or non-array baskets give no rows; an item listed twice gives
    two rows. A count that is not a whole number fails the job.
    """
    entries = basket_entries(basket)
    if with_position:
        exploded = orders.select(*keep, F.posexplode(entries).alias("entry_index", "_e"))
        extra = [F.col("entry_index").cast("long").alias("entry_index")]
    else:
        exploded = orders.select(*keep, F.explode(entries).alias("_e"))
        extra = []
    return exploded.select(
        *keep, *extra,
        F.col("_e.item_key").alias("item_key"),
        strict_long(F.col("_e.item_count"), "item_count").alias("item_count"),
    )


def parsed_basket(orders: DataFrame, basket: str = "item_basket_description",
                  name: str = "_entries") -> DataFrame:
    """Orders with their basket parsed once into an array column ``name``."""
    return orders.withColumn(name, basket_entries(basket))


def basket_total_items(entries: Column) -> Column:
    """Sum of item counts in a parsed basket, NULL when there are none (per row, no shuffle)."""
    counts = F.transform(entries, lambda e: strict_long(e["item_count"], "item_count"))
    return F.aggregate(counts, F.lit(None).cast("long"),
                       lambda acc, c: F.when(c.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0).cast("long")) + c))


def basket_item_keys(entries: Column) -> Column:
    """Distinct non-NULL item keys of a parsed basket, ascending."""
    return F.array_sort(F.array_distinct(F.filter(
        F.transform(entries, lambda e: e["item_key"]), lambda k: k.isNotNull())))


def joined_keys(keys: Column) -> Column:
    """Keys joined by ','; NULL when there are none."""
    return F.when(F.size(keys) > 0, F.array_join(keys, ","))


def pair_counts(lines: DataFrame, group: str, item: str, block: int = 64) -> DataFrame:
    """For every group, each pair of rows a, b with a.item < b.item counts once.

    One shuffle by group brings its items together. Sorted and cut into blocks,
    each block is paired with itself and the later ones, so a row never holds
    more than ``block`` squared pairs, however large a group is. Pairs are
    counted with map-side partial aggregation: no self-join, and no hot pair
    overloads a task.
    """
    items = F.sort_array(F.collect_list(item))
    starts = F.sequence(F.lit(1), F.size("_items"), F.lit(block))
    baskets = (lines.where(F.col(item).isNotNull()).groupBy(group).agg(items.alias("_items")).where("size(_items) > 1")
               .select(F.transform(starts, lambda at: F.slice("_items", at, block)).alias("_blocks")))
    left = baskets.select("_blocks", F.posexplode("_blocks").alias("_at", "_left"))
    both = left.select("_left", F.explode(F.slice("_blocks", F.col("_at") + 1, F.size("_blocks"))).alias("_right"))
    pairs = both.select(F.explode(F.flatten(F.transform(
        "_left", lambda a: F.transform(F.filter("_right", lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("_p"))
    return pairs.groupBy(F.col("_p.a").alias(f"{item}_a"), F.col("_p.b").alias(f"{item}_b")).count()

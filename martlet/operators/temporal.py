"""Versioned histories, latest-per-key, as-of and interval joins.

All of these key on an entity (an item) and order by time. Windows run only
over dimension-sized inputs (item logs, promotion windows); fact-sized inputs
meet them through equi-joins on the entity key plus a range condition: a
broadcast hash join when the dimension side is measured small, and a sort-merge
join with skewed partitions split otherwise. No fact row is ever held in a window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.operators.lookups import HASH_BYTES, lookup, stored


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def scd2_intervals(df: DataFrame, key: str | Sequence[str], order_by: Sequence[Column],
                   start: str, end: str, bucket: str = "day") -> DataFrame:
    """Close each version at the start of the next version of the same key.

    ``end`` is the ``start`` of the following row in ``order_by`` order (which
    must begin with ``start``), NULL for the last (current) version.

    The window runs per key and time bucket, so one key with a large share of
    all versions is spread over many tasks. The last version of a bucket is
    closed by the first start of the key's next non-empty bucket, found in a
    small table of one row per key and bucket.
    """
    keys = _cols(key)
    bucketed = df.withColumn("_bucket", F.date_trunc(bucket, F.col(start)))
    local = bucketed.withColumn(
        "_next_here", F.lead(F.col(start)).over(Window.partitionBy(*keys, "_bucket").orderBy(*order_by)))
    firsts = bucketed.groupBy(*keys, "_bucket").agg(F.min(start).alias("_first"))
    following = firsts.select(
        *keys, "_bucket",
        F.lead("_first").over(Window.partitionBy(*keys).orderBy("_bucket")).alias("_next_bucket_first"))
    joined = local.join(following, [*keys, "_bucket"], "left")
    return (joined.withColumn(end, F.coalesce(F.col("_next_here"), F.col("_next_bucket_first")))
            .select(*df.columns, end))


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_key: Column,
                   value_cols: Sequence[str], prefix: str = "") -> DataFrame:
    """The values of the last row per key in ``order_key`` order.

    An aggregate (``max_by``) rather than a ranked window: it combines partial
    results map-side, so a hot key never lands whole in one task.
    Rows whose ``order_key`` is NULL are ignored.
    """
    packed = F.struct(*[F.col(c) for c in value_cols])
    picked = df.groupBy(*_cols(key)).agg(F.max_by(packed, order_key).alias("_latest"))
    return picked.select(*_cols(key), *[F.col("_latest")[c].alias(prefix + c) for c in value_cols])


def latest_per_rare_key(df: DataFrame, key: str | Sequence[str], order_key: Column, value_cols: Sequence[str]) -> DataFrame:
    """The same rows as :func:`latest_per_key`, for stored tables in which most keys occur once.

    Keys are counted by their hashes. Rows whose hash occurs once are the latest
    of their key and stay in place; only the others are grouped.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*_cols(key)))
    repeated = lookup(hashed.groupBy("_hash").count().where("count > 1").select("_hash"), HASH_BYTES)
    latest = latest_per_key(hashed.join(repeated, "_hash", "left_semi"), key, order_key, value_cols)
    return hashed.join(repeated, "_hash", "left_anti").select(*latest.columns).unionByName(latest)


def asof_intervals(versions: DataFrame, by: str, valid_from: str, order_by: Sequence[Column],
                   value_cols: Sequence[str]) -> DataFrame:
    """Turn versions into the half-open periods in which each one is the latest.

    Versions that tie on ``valid_from`` get empty periods except the last in
    ``order_by`` order, so an as-of lookup at that instant finds exactly it.
    """
    closed = scd2_intervals(versions, by, order_by, valid_from, "_to")
    periods = closed.select(by, *value_cols, F.col(valid_from).alias("_from"), "_to")
    return periods.where(F.col("_to").isNull() | (F.col("_to") > F.col("_from")))


def in_pieces(spans: DataFrame, by: str, start: str, end: str) -> tuple[DataFrame, DataFrame]:
    """Cut half-open spans into pieces that can be found by an equi-join.

    The time between a key's first and last start is divided into as many equal
    steps as the key has spans. Returns one row per key with its first start
    (``_origin``), length of a step (``_step``) and last step (``_last``), and the
    spans, one row for each step (``_piece``) they touch. Spans that follow each
    other make two pieces each on average, however many a key has.
    """
    live = spans.where(F.col(end).isNull() | (F.col(end) > F.col(start)))
    first, last = F.unix_micros(F.min(start)), F.unix_micros(F.max(start))
    steps = live.groupBy(by).agg(first.alias("_origin"), F.expr(f"(unix_micros(max({start})) - unix_micros(min({start}))) div count(1) + 1").alias("_step"),
                                 last.alias("_newest"))
    steps = steps.select(by, "_origin", "_step", F.expr("(_newest - _origin) div _step").alias("_last"))
    cut = live.join(steps, by).withColumn("_piece", F.explode(F.sequence(
        F.expr(f"(unix_micros({start}) - _origin) div _step"),
        F.expr(f"least(coalesce((unix_micros({end}) - 1 - _origin) div _step, _last), _last)"))))
    return steps, cut.drop("_origin", "_step", "_last")


def _range_join(facts: DataFrame, spans: DataFrame, by: str, at: str, start: str, end: str, how: str) -> DataFrame:
    """Facts with the spans of their key that cover ``at``: each fact meets only the spans of its own step."""
    steps, cut = in_pieces(stored(spans), by, start, end)
    added = [c for c in spans.columns if c != by]
    cut = lookup(cut.select(F.col(by).alias("_by"), "_piece", F.struct(*added).alias("_span")))
    placed = facts.join(lookup(steps), by, "left" if how == "left" else "inner").select(
        *(facts[c] for c in facts.columns), F.expr(f"least((unix_micros({at}) - _origin) div _step, _last)").alias("_step_of"))
    cond = ((F.col(by) == F.col("_by")) & (F.col("_step_of") == F.col("_piece")) & (F.col(f"_span.{start}") <= F.col(at))
            & (F.col(f"_span.{end}").isNull() | (F.col(at) < F.col(f"_span.{end}"))))
    return placed.join(cut, cond, how).select(*facts.columns, *(F.col(f"_span.{c}").alias(c) for c in added))


def asof_join(facts: DataFrame, periods: DataFrame, by: str, at: str,
              how: str = "inner") -> DataFrame:
    """Backward as-of join: each fact meets the period of its key covering ``at``
    (``_from <= at < _to``, open-ended when ``_to`` is NULL); inclusive, no tolerance.

    ``periods`` comes from :func:`asof_intervals`, which makes the match unique.
    Facts are not sorted or grouped, and the work grows with facts plus
    periods, not with their product.
    """
    return _range_join(facts, periods, by, at, "_from", "_to", how).drop("_from", "_to")


def interval_join(facts: DataFrame, windows: DataFrame, by: str, at: str,
                  start: str, end: str, how: str = "inner") -> DataFrame:
    """Facts whose key equals the window's and ``start <= at < end``; inner or left."""
    return _range_join(facts, windows, by, at, start, end, how)

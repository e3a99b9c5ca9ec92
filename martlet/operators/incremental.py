"""Incremental loads on plain files: upsert, watermarks, new keys, schema sync."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def merge_by_key(target: DataFrame, delta: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Upsert: target rows whose key appears in ``delta`` are replaced by the
    delta's rows, the rest are kept, and new keys are inserted.

    Rows with a NULL key never match and are kept from both sides.
    """
    keys = _cols(key)
    delta_keys = delta.select(*keys)
    for k in keys:
        delta_keys = delta_keys.where(F.col(k).isNotNull())
    kept = target.join(delta_keys.distinct(), keys, "left_anti").select(*target.columns)
    return kept.unionByName(delta)


def watermark_value(target: DataFrame, col: str):
    """The target's maximum of ``col`` (None when the target is empty)."""
    return target.agg(F.max(col).alias("m")).first()["m"]


def rows_newer_than(df: DataFrame, col: str, mark) -> DataFrame:
    """Rows strictly newer than ``mark``; all rows when ``mark`` is None."""
    return df if mark is None else df.where(F.col(col) > F.lit(mark))


def logs_after(raw: DataFrame, staging: Callable[[DataFrame], DataFrame], col: str, mark: int | None) -> DataFrame:
    """Staged log rows strictly newer than ``mark`` (epoch microseconds); all rows when it is None.

    Up to the second, the raw time text sorts like the time. It is compared with
    the mark first, so file statistics skip older logs and their text is never parsed.
    """
    if mark is None:
        return staging(raw)
    second = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=mark // 1_000_000)
    recent = raw.where(F.col(col) >= F.lit(second.isoformat(sep=" ")))
    return staging(recent).where(F.col(col) > F.timestamp_micros(F.lit(mark)))


def rows_with_new_keys(df: DataFrame, target: DataFrame | None, key: str | Sequence[str]) -> DataFrame:
    """Rows whose key is not NULL and not yet present in the target."""
    keys = _cols(key)
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    if target is None:
        return present
    return present.join(target.select(*keys).distinct(), keys, "left_anti").select(*df.columns)


def sync_columns(target: DataFrame, delta: DataFrame) -> DataFrame:
    """Reshape ``target`` to the delta's columns: new columns become typed
    NULLs, removed columns are dropped and changed types are adopted (stored
    values that do not convert become NULL)."""
    present = set(target.columns)
    return target.select(*[
        (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in delta.schema.fields
    ])


def merge_with_schema_sync(target: DataFrame, delta: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Upsert after bringing the stored rows to the delta's shape."""
    return merge_by_key(sync_columns(target, delta), delta, key)

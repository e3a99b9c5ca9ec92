"""Small tables that large ones are joined with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.session import shared_root

# The most that one broadcast table takes in each executor, by the sizes given for its rows.
BROADCAST_BYTES = 128 << 20
# What a row takes there that holds nothing but a hash.
HASH_BYTES = 48
# What a row takes there that holds nothing but a digest.
DIGEST_BYTES = 80


def digest(*keys: str) -> tuple[Column, Column]:
    """128 bits that stand for the values of ``keys``, in two columns: less to shuffle and to broadcast than long text.

    Hashes skip NULLs, so rows with a NULL key must be left out on one side of a join.
    """
    return F.xxhash64(*keys), F.xxhash64(F.lit(1), *reversed(keys))


def stored(df: DataFrame) -> DataFrame:
    """Compute a table once and keep it in the shared folder, where every executor can read it."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def lookup(df: DataFrame, row_bytes: int = 200) -> DataFrame:
    """The same rows, computed once and broadcast if their measured number allows it.

    Spark's own estimates for derived tables are far too high, and by the time it
    has measured them it has already shuffled the large side of the join.
    """
    kept = stored(df)
    return F.broadcast(kept) if kept.count() * row_bytes <= BROADCAST_BYTES else kept

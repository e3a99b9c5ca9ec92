"""Distribute documents over shards of near-equal size by best-fit-decreasing bin packing.

Documents with equal texts belong together. Groups are gathered by the hash of
their text into a bounded number of bundles, whose sizes are summed before any
shuffle. Only these sums come to one place, where the bundles are sorted by
size and each enters the shard with the least room that still holds it. The
shard capacity is the smallest with which all bundles fit.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.batches import broadcast_if_small, stored


class RoomTree:
    """A balanced search tree (treap) of (room left, shard), kept in order of room."""

    def __init__(self):
        self.root = None
        self.random = random.Random(1)

    def _split(self, node, key):
        """Nodes below ``key`` and the rest. A node is [key, priority, left, right]."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], rest = self._split(node[3], key)
            return node, rest
        below, node[2] = self._split(node[2], key)
        return below, node

    def _merge(self, a, b):
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            a[3] = self._merge(a[3], b)
            return a
        b[2] = self._merge(a, b[2])
        return b

    def add(self, room: int, shard: int) -> None:
        below, rest = self._split(self.root, (room, shard))
        self.root = self._merge(self._merge(below, [(room, shard), self.random.random(), None, None]), rest)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room of at least ``size``, if any."""
        below, rest = self._split(self.root, (size, -1))
        if rest is None:
            self.root = below
            return None
        parent, node = None, rest
        while node[2] is not None:
            parent, node = node, node[2]
        if parent is None:
            rest = node[3]
        else:
            parent[2] = node[3]
        self.root = self._merge(below, rest)
        return node[0]


def fit(sizes: Sequence[int], order: Sequence[int], shards: int, capacity: int) -> list[int] | None:
    """The shard of each size when taken in ``order``; None if they don't fit."""
    rooms = RoomTree()
    for shard in range(shards):
        rooms.add(capacity, shard)
    placed = [0] * len(sizes)
    for i in order:
        found = rooms.take_tightest(sizes[i])
        if found is None:
            return None
        placed[i] = found[1]
        rooms.add(found[0] - sizes[i], found[1])
    return placed


def balanced_shards(sizes: Sequence[int], shards: int) -> list[int]:
    """The shard of each size, with the least capacity that a bisection finds to suffice, to a ten-thousandth.

    A size above an equal share of what is left gets a shard of its own, as it
    can't be divided; the others share the remaining shards.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    placed, left, total, alone = [0] * len(sizes), shards, sum(sizes), 0
    while left > 1 and alone < len(order) and sizes[order[alone]] * left > total:
        left -= 1
        placed[order[alone]] = left
        total -= sizes[order[alone]]
        alone += 1
    rest = order[alone:]
    low = -(-total // left)
    high = low + max((sizes[i] for i in rest), default=0)  # with this much, some shard always has room
    best = fit(sizes, rest, left, high)
    while high - low > low // 10_000:
        middle = (low + high) // 2
        found = fit(sizes, rest, left, middle)
        if found is None:
            low = middle + 1
        else:
            best, high = found, middle
    for i in rest:
        placed[i] = best[i]
    return placed


def shard_documents(docs: DataFrame, shards: int = 16, bundles: int = 8192, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of each document.

    ``size`` is the number of UTF-8 bytes of the text plus one, a null text
    having none. Documents with equal texts share a shard; if one such group is
    larger than an equal share, its shard is larger than the others. ``slot``
    numbers the documents of a shard from 0 without gaps, for writing them at
    known places. Repeated rows have their own slots. Other columns are left
    out. An empty table gives no rows.

    Slots are numbered within cells of bounded row counts: a bundle, or a part
    of one that holds many copies, so no task has to sort a whole shard.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    thin = stored(docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(value) + 1).cast("long").alias("size"),
                       F.crc32(value.cast("binary")).alias("text_crc32"),
                       F.pmod(F.xxhash64(value), F.lit(bundles)).cast("int").alias("bundle")))
    sums = sorted((r.bundle, r.size, r.n) for r in thin.groupBy("bundle").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect())
    placed = balanced_shards([size for _, size, _ in sums], shards) if sums else []
    most = max(1, sum(n for _, _, n in sums) // bundles)
    plan = docs.sparkSession.createDataFrame(
        [(b, shard, 1 + n // (4 * most)) for (b, _, n), shard in zip(sums, placed, strict=True)], "bundle int, shard int, parts int")
    spread = (thin.join(F.broadcast(plan), "bundle")
              .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")))
    cells = spread.groupBy("shard", "bundle", "part").agg(F.count("*").alias("n")).collect()
    starts, filled = [], [0] * shards
    for shard, bundle, part, n in sorted(map(tuple, cells)):
        starts.append((bundle, part, filled[shard]))
        filled[shard] += n
    offsets = docs.sparkSession.createDataFrame(starts, "bundle int, part int, first long")
    within = F.row_number().over(Window.partitionBy("bundle", "part").orderBy("doc_id", "text_crc32", "size"))
    return (spread.withColumn("within", within).join(broadcast_if_small(offsets, row_bytes=64), ["bundle", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("within") - 1).alias("slot")))

"""Ranked search over documents with a K2-treap: terms by documents, as a quadtree of impacts.

An index has one row for each block of documents. Its grid has a row for each
term, the most frequent first, and a column for each document by rising id.
Squares without any entry are left out of the tree, and each other one knows the
greatest impact inside. A search follows the paths of all its terms at once: the
greatest impacts of a range of documents bound the score of each of them, and
the range with the highest bound is halved next. Most documents are never
looked at, and the best ones are exact.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.batches import stored, utf8, with_batch_columns
from martlet.llm.decontamination import words_of

BLOCK_DOCUMENTS = 1 << 14
# Document ranges halved at a time; more at once save steps but look at more.
RANGES_AT_ONCE = 48
# The most that the search terms sent to the workers take in one pass over the index.
QUERY_BYTES = 32 << 20
_BITS_BELOW = np.array([[(mask & ((1 << bit) - 1)).bit_count() for bit in range(4)] for mask in range(16)], np.int64)


@dataclass(frozen=True)
class SearchIndex:
    """A stored index: its blocks, how many documents have terms, and how many terms they have."""

    blocks: DataFrame
    documents: int
    terms: int


def _spread(values: np.ndarray, bits: int) -> np.ndarray:
    """Each number with a zero before each of its bits."""
    out = np.zeros_like(values)
    for i in range(bits):
        out |= ((values >> i) & 1) << (2 * i)
    return out


def grid_tree(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, height: int) -> tuple[bytes, np.ndarray]:
    """The quadtree of a sparse grid: which quarters of each square exist, from the top down, and the impacts in its order.

    Squares at the top have ``2 ** height`` rows and columns and stand in a column, one for each such run of rows.
    """
    low = (1 << height) - 1
    keys = (rows >> height << 2 * height) | _spread(rows & low, height) << 1 | _spread(columns, height)
    order = np.argsort(keys)
    keys, levels = keys[order], []
    for _ in range(height):
        starts = np.flatnonzero(np.r_[True, keys[1:] >> 2 != keys[:-1] >> 2])
        levels.append(np.bitwise_or.reduceat(1 << (keys & 3), starts).astype(np.uint8))
        keys = keys[starts] >> 2
    return b"".join(x.tobytes() for x in reversed(levels)), impacts[order]


class Treap:
    """The tree of one block, opened for searching."""

    def __init__(self, masks: bytes, impacts: np.ndarray, height: int, terms: int):
        self.height, size = height, ((terms - 1) >> height) + 1
        levels, at, all_masks = [], 0, np.frombuffer(masks, np.uint8)
        for _ in range(height):
            levels.append(all_masks[at:at + size])
            at, size = at + size, int(np.bitwise_count(levels[-1]).sum())
        # Squares are numbered from the top down; the last number is an empty one.
        self.masks = np.concatenate([all_masks, np.zeros(len(impacts) + 1, np.uint8)])
        self.empty = len(self.masks) - 1
        counts = np.bitwise_count(all_masks).astype(np.int64)
        # Children follow each other in the order of their parents, the next level after the last.
        self.first = np.concatenate([len(levels[0]) + counts.cumsum() - counts, np.full(len(impacts) + 1, self.empty)])
        greatest = [impacts]
        for level in reversed(levels):
            starts = np.bitwise_count(level).astype(np.int64).cumsum() - np.bitwise_count(level)
            greatest.append(np.maximum.reduceat(greatest[-1], starts))
        self.greatest = np.concatenate([*reversed(greatest), [0]]).astype(np.int64)

    def best(self, rows: np.ndarray, weights: np.ndarray, most: int, ids: list, found: list[tuple]) -> list[tuple]:
        """The ``most`` best of ``found`` and this block's documents, as (-score, id) in order."""
        height, last = self.height, len(ids)
        nodes = (rows >> height)[None, :]
        bounds, level, column = self.greatest[nodes] @ weights, np.zeros(1, np.int64), np.zeros(1, np.int64)
        while len(bounds):
            if len(found) == most:  # of equal scores only smaller ids still count
                least, before = -found[-1][0], bisect_left(ids, found[-1][1])
                useful = (bounds > least) | ((bounds == least) & (column << (height - level) < before))
                nodes, bounds, level, column = nodes[useful], bounds[useful], level[useful], column[useful]
            order = np.lexsort((column << (height - level), -bounds))
            now, later = order[:RANGES_AT_ONCE], order[RANGES_AT_ONCE:]
            single = level[now] == height
            done, now = now[single], now[~single]
            if len(done):
                found = sorted(found + [(-int(bounds[i]), ids[column[i]]) for i in done])[:most]
            row_bit = (rows[None, :] >> (height - 1 - level[now])[:, None]) & 1
            masks, first = self.masks[nodes[now]], self.first[nodes[now]]
            halves = []
            for half in (0, 1):
                quarter = 2 * row_bit + half
                halves.append(np.where(masks >> quarter & 1, first + _BITS_BELOW[masks, quarter], self.empty))
            new = np.concatenate(halves)
            new_level = np.tile(level[now] + 1, 2)
            new_column = np.concatenate([column[now] * 2, column[now] * 2 + 1])
            new_bounds = self.greatest[new] @ weights
            some = (new_bounds > 0) & (new_column << (height - new_level) < last)
            nodes = np.concatenate([nodes[later], new[some]])
            bounds = np.concatenate([bounds[later], new_bounds[some]])
            level = np.concatenate([level[later], new_level[some]])
            column = np.concatenate([column[later], new_column[some]])
        return found


def _block(entries: list[tuple], vocabulary: dict[bytes, int], average: tuple[int, int], kind: pa.DataType) -> pa.RecordBatch:
    """One row of the index from (id, number of terms, term numbers, occurrences) of each document."""
    documents, terms = average
    entries.sort(key=lambda x: x[0])
    sizes = [len(x[2]) for x in entries]
    term = np.concatenate([np.array(x[2], np.int64) for x in entries])
    times = np.concatenate([np.array(x[3], np.int64) for x in entries])
    length = np.repeat(np.array([10 + 90 * x[1] * documents // terms for x in entries], np.int64), sizes)
    impacts = 1_000_000_000 * times // (1000 * times + 8 * length)
    holders = np.bincount(term, minlength=len(vocabulary))
    order = np.argsort(-holders, kind="stable")
    row = np.empty_like(order)
    row[order] = np.arange(len(order))
    height = max(1, (len(entries) - 1).bit_length())
    masks, impacts = grid_tree(row[term], np.repeat(np.arange(len(entries)), sizes), impacts, height)
    words = list(vocabulary)
    made = [pa.array([[x[0] for x in entries]], pa.list_(kind)), pa.array([[words[i] for i in order]], pa.list_(pa.binary())),
            pa.array([holders[order].tolist()], pa.list_(pa.int64())), pa.array([height], pa.int32()), pa.array([masks], pa.binary()),
            pa.array([impacts.astype("<u4").tobytes()], pa.binary())]
    return pa.RecordBatch.from_arrays(made, names=["ids", "terms", "holders", "height", "masks", "impacts"])


def count_terms(texts: DataFrame) -> tuple[int, int]:
    """How many rows of the column ``text`` have terms, and how many terms they have, repeats included."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(words_of(x)) for x in utf8(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array([sum(map(bool, sizes))], pa.int64()), pa.array([sum(sizes)], pa.int64())],
                                             names=["documents", "terms"])

    counted = texts.select("text").mapInArrow(totals, "documents long, terms long")
    return tuple(counted.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in counted.columns)).first())


def build_index(docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text",
                block_entries: int = 1_000_000) -> SearchIndex:
    """Index the whole text of each document and store it as Parquet in ``folder``, a new one.

    Terms are runs of digits, letters (A-Z in lower case) and characters beyond
    ASCII. A term's impact grows with its occurrences and shrinks with the
    document's length relative to the average. Documents without an id or without terms,
    null texts among them, can't be found. A repeated row is found as often as it occurs.
    A block ends with the document that brings it to ``block_entries`` entries or
    ``BLOCK_DOCUMENTS`` documents, so a task holds no more than that at a time.
    """
    thin = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).filter("id IS NOT NULL AND text IS NOT NULL")
    average = count_terms(thin)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fresh() -> tuple[list, int, dict]:
            vocabulary: defaultdict = defaultdict()
            vocabulary.default_factory = vocabulary.__len__
            return [], 0, vocabulary

        entries, filled, vocabulary = fresh()
        for batch in batches:
            kind = batch.column(0).type
            for key, value in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                counts = Counter(words_of(value))
                if counts:
                    entries.append((key, counts.total(), [vocabulary[x] for x in counts], list(counts.values())))
                    filled += len(counts)
                if filled >= block_entries or len(entries) >= BLOCK_DOCUMENTS:
                    yield _block(entries, vocabulary, average, kind)
                    entries, filled, vocabulary = fresh()
        if entries:
            yield _block(entries, vocabulary, average, kind)

    id_type = thin.schema["id"].dataType.simpleString()
    row = f"ids array<{id_type}>, terms array<binary>, holders array<bigint>, height int, masks binary, impacts binary"
    thin.mapInArrow(blocks, row).write.parquet(folder)
    return SearchIndex(docs.sparkSession.read.schema(row).parquet(folder), *average)


def _weighted_terms(index: SearchIndex, items: DataFrame) -> DataFrame:
    """``item`` and its ``terms``, each with its weight: the fewer documents hold it, the more it counts."""
    def terms():
        return lambda batch: [[list(set(words_of(x))) for x in utf8(batch.column(1))]]

    wanted = stored(with_batch_columns(items, "terms array<binary>", terms).select("item", F.explode("terms").alias("term")).distinct())
    held = index.blocks.select(F.explode(F.arrays_zip("terms", "holders")).alias("x")).select(F.col("x.terms").alias("term"), "x.holders")
    held = held.join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("holders").alias("holders"))
    return wanted.join(held, "term").groupBy("item").agg(F.collect_list(F.struct("term", "holders")).alias("terms"))


def _search_blocks(batches: Iterator[pa.RecordBatch], items: list[tuple], most: int) -> Iterator[pa.RecordBatch]:
    """The best documents of each item (id, terms, weights) among all blocks of a task, whose scores each next block has to beat."""
    number = {x: i for i, x in enumerate({x for _, own, _ in items for x in own})}
    terms = pa.array(list(number), pa.binary())
    asked = [(np.array([number[x] for x in own]), np.array(weights, np.int64)) for _, own, weights in items]
    best: list[list[tuple]] = [[] for _ in items]
    kind = None
    for batch in batches:
        kind = batch.column(0).type.value_type
        for ids, own, height, masks, impacts in zip(*batch.columns, strict=True):
            rows = pc.fill_null(pc.index_in(terms, value_set=own.values), -1).to_numpy()
            treap = Treap(masks.as_py(), np.frombuffer(impacts.as_py(), "<u4"), height.as_py(), len(own.values))
            ids = ids.as_py()
            for i, (at, weights) in enumerate(asked):
                known = rows[at] >= 0
                if known.any():
                    best[i] = treap.best(rows[at][known], weights[known], most, ids, best[i])
    rows = [(item, key, -score) for (item, _, _), found in zip(items, best, strict=True) for score, key in found]
    if rows:
        item, key, score = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(key, kind), pa.array(score, pa.int64())], names=["item", "id", "score"])


def search(index: SearchIndex, items: DataFrame, most: int = 10, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``most`` best documents of each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    The score adds weight times impact over the item's terms, each once. Equal
    scores rank by rising document id; documents that share no term are left out, so an
    item without known terms has no rows. Item rows with one id count as one item.
    Items are sent to the workers in portions of bounded size, one pass over the index for each.
    """
    weighted = stored(_weighted_terms(index, items.select(F.col(item_id).alias("item"), F.col(text).alias("text"))))
    size = F.aggregate("terms", F.lit(200).cast("long"), lambda n, x: n + F.octet_length(x["term"]) + 100)
    n, taken = weighted.agg(F.count("*"), F.sum(size)).first()
    portions = max(1, min(n, -(-(taken or 0) // QUERY_BYTES)))
    item_type, id_type = items.schema[item_id].dataType, index.blocks.schema["ids"].dataType.elementType
    row = f"item {item_type.simpleString()}, id {id_type.simpleString()}, score long"

    def weight(holders: int) -> int:
        return floor(1000 * log((2 * index.documents + 2) / (2 * holders + 1)))

    found = None
    for i in range(portions):
        asked = weighted.filter(F.pmod(F.xxhash64("item"), F.lit(portions)) == i).collect()
        shared = items.sparkSession.sparkContext.broadcast(
            [(r.item, [bytes(x.term) for x in r.terms], [weight(x.holders) for x in r.terms]) for r in asked])
        rows = index.blocks.select("ids", "terms", "height", "masks", "impacts").mapInArrow(
            lambda batches, shared=shared: _search_blocks(batches, shared.value, most), row)
        found = rows if found is None else found.union(rows)
    # Each task gives its own best; a salted round keeps the last one small.
    for of in (["item", F.pmod(F.xxhash64("id"), F.lit(64))], ["item"]):
        place = F.row_number().over(Window.partitionBy(*of).orderBy(F.desc("score"), "id"))
        found = found.withColumn("rank", place).filter(F.col("rank") <= most)
    return found.select(F.col("item").alias(item_id), "rank", F.col("id").alias("doc_id"), "score")

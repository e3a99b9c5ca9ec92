"""Find passages of benchmark items in documents with a Wu-Manber search over words.

All runs of ten words of the items are searched for at once. A table says for
each pair of neighbouring words how far it lies from the end of any run that
contains it; the search reads the pair at its current position and jumps that
far, nine words at a time in text that shares nothing with the items. Where the
distance is zero, the ten words up to there are compared with the runs that have
their hash.

All tables are flat arrays. Pairs are kept as 32-bit hashes; pairs with one hash
share the smaller distance, which costs a look-up and misses nothing.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.batches import stored, utf8, with_batch_columns

# The most that the tables of one pass over the documents take.
SLICE_BYTES = 128 << 20
# What a run takes in them besides its words and its item's id: its hash, where these two are, and its share of the distances.
RUN_BYTES = 8 + 8 + 32

# Digits, letters (made lower case) and everything beyond ASCII belong to words.
_FOLD = bytes(i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i > 127 else 32 for i in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def _pair(words: list[bytes], end: int, block: int) -> int:
    return crc32(words[end - 1], crc32(words[end - 2]) if block == 2 else 0)


def _hash(run: bytes) -> int:
    return xxhash.xxh3_64_intdigest(run)


class RunSearch:
    """Search for word runs of one length, given the words, the hash, the pairs and the item of each."""

    def __init__(self, length: int, runs: pa.Array, hashes: np.ndarray, pairs: np.ndarray, items: pa.Array):
        self.length = length
        self.block = min(2, length)
        self.furthest = length - self.block + 1
        self.mask = (1 << max(10, (16 * len(runs) - 1).bit_length())) - 1
        ahead = np.full(self.mask + 1, min(self.furthest, 255), np.uint8)
        for at in range(pairs.shape[1]):  # the smallest distance comes last and stays
            distance = pairs.shape[1] - 1 - at
            if distance < 255:
                ahead[pairs[:, at] & self.mask] = distance
        self.ahead = ahead.tobytes()
        order = np.argsort(hashes)
        self.hashes, self.runs = array("Q", hashes[order].tobytes()), runs.take(pa.array(order))
        coded = items.dictionary_encode()
        self.items, self.item_at = coded.dictionary, array("i", coded.indices.to_numpy()[order].astype(np.int32).tobytes())

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """The start of each occurrence and the items that have this run."""
        end, length, block, mask, distances, hashes = self.length, self.length, self.block, self.mask, self.ahead, self.hashes
        while end <= len(words):
            ahead = distances[_pair(words, end, block) & mask]
            if not ahead:
                run = b" ".join(words[end - length:end])
                value = _hash(run)
                at, items = bisect_left(hashes, value), set()
                while at < len(hashes) and hashes[at] == value:
                    if self.runs[at].as_py() == run:
                        items.add(self.items[self.item_at[at]].as_py())
                    at += 1
                if items:
                    yield end - length, items
                ahead = 1
            end += ahead


def item_runs(items: DataFrame, run_length: int) -> DataFrame:
    """One row for each distinct run of each item (id, text): its length, words, hash and the hashes of its pairs."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                words = words_of(text)
                length = min(run_length, len(words))
                block = min(2, length)
                pairs = np.array([_pair(words, end, block) for end in range(block, len(words) + 1)] if words else [], "<u4")
                for at in range(0, len(words) - length + 1 if words else 0, 10_000):
                    starts = range(at, min(at + 10_000, len(words) - length + 1))
                    found = [b" ".join(words[i:i + length]) for i in starts]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item or ""] * len(starts), pa.string()), pa.array([length] * len(starts), pa.int32()),
                         pa.array(found, pa.binary()), pa.array(np.array([_hash(x) for x in found], np.uint64).view(np.int64)),
                         pa.array([pairs[i:i + length - block + 1].tobytes() for i in starts], pa.binary())],
                        names=["item", "length", "run", "hash", "pairs"])

    return items.mapInArrow(runs, "item string, length int, run binary, hash long, pairs binary").distinct()


def table_bytes(runs: DataFrame) -> int:
    """What the search tables of these runs take at most."""
    return runs.agg(F.sum(F.octet_length("item") + F.octet_length("run") + RUN_BYTES)).first()[0] or 0


def searches(runs: pa.Table) -> list[RunSearch]:
    """One search for the full run length and one for each length of shorter items."""
    made = []
    for length in sorted(set(runs.column("length").to_pylist())):
        own = runs.filter(pc.equal(runs.column("length"), length))
        pairs = np.frombuffer(b"".join(own.column("pairs").to_pylist()), "<u4").reshape(len(own), -1)
        made.append(RunSearch(length, pa.array(own.column("run").to_pylist(), pa.binary()), own.column("hash").to_numpy().view(np.uint64), pairs,
                              pa.array(own.column("item").to_pylist(), pa.string())))
    return made


def mark_contamination(docs: DataFrame, benchmark: DataFrame, run_length: int = 10, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``contaminated`` to each document.

    A word is hit if it lies in an occurrence of ``run_length`` consecutive
    words of an item, or of the whole item if that is shorter. ``items`` are
    the ids, as sorted strings, of all items with an occurring run. Items
    without words match nothing; an item without an id counts as ''. Documents
    without words, null texts among them, have no hits. Rows and other columns
    stay; input columns named like an added one are replaced.

    The runs are made in Spark tasks and sent to the workers in portions whose
    tables have a bounded size, one pass over the documents for each, so a
    benchmark of any size is searched whole. Between passes the documents are
    stored, so that one portion at a time is in memory.
    """
    runs = stored(item_runs(benchmark.select(F.col(item_id).cast("string"), F.col(item_text)), run_length))
    portions = max(1, min(runs.count(), -(-table_bytes(runs) // SLICE_BYTES)))
    added = "n_words long, n_hit long, items array<string>, contaminated boolean, __hit_words array<int>"
    marked = docs.withColumn("__hit_words", F.lit(None).cast("array<int>")).withColumn("items", F.lit(None).cast("array<string>"))
    for i in range(portions):
        if i:
            marked = stored(marked)
        portion = runs.filter(F.pmod(F.xxhash64("run", "item"), F.lit(portions)) == i).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(searches(portion))
        at, hits_at, items_at = map(marked.columns.index, (text, "__hit_words", "items"))

        def compute(shared=shared, at=at, hits_at=hits_at, items_at=items_at):
            def mark(batch: pa.RecordBatch) -> list:
                out: list[list] = [[], [], [], [], []]
                earlier = zip(batch.column(hits_at).to_pylist(), batch.column(items_at).to_pylist(), strict=True)
                for value, (hit, items) in zip(utf8(batch.column(at)), earlier, strict=True):
                    words = words_of(value)
                    hit, items = set(hit or ()), set(items or ())
                    for search in shared.value:
                        for start, own in search.find(words):
                            hit.update(range(start, start + search.length))
                            items |= own
                    for column, x in zip(out, (len(words), len(hit), sorted(items), bool(hit), sorted(hit)), strict=True):
                        column.append(x)
                return out

            return mark

        marked = with_batch_columns(marked, added, compute)
    return marked.drop("__hit_words")

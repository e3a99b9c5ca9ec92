"""Pack tokenized documents into sequences of near-equal length.

Each map task packs the documents it reads, so packing needs no shuffle. It
gathers blocks worth a few hundred sequences and divides each block by
Karmarkar-Karp multiway differencing: every piece starts as a partial division
with one filled window, and the two divisions with the widest spread are merged
again and again, fullest windows against emptiest, until one is left. If its
fullest window exceeds the capacity, the block is divided again into one window
more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from martlet.llm.vocabulary import TokenIds, require_blank_free, word_table

PIECES = ("start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def divide(sizes: list[int], windows: int) -> tuple[np.ndarray, int]:
    """Divide sizes over windows by differencing: the window of each size, and the fullest total."""
    # A division: its window totals in ascending order. A merge remembers both
    # parts and where each window went, to be followed back once all are merged.
    divisions: list[tuple] = []
    queue = []
    for i, size in enumerate(sizes):
        totals = np.zeros(windows, np.int64)
        totals[-1] = size
        queue.append((-size, i, totals))
        divisions.append(())
    heapq.heapify(queue)
    while len(queue) > 1:
        _, left, a = heapq.heappop(queue)
        _, right, b = heapq.heappop(queue)
        totals = a + b[::-1]
        order = np.argsort(totals, kind="stable")
        totals = totals[order]
        heapq.heappush(queue, (-int(totals[-1] - totals[0]), len(divisions), totals))
        divisions.append((left, right, order))
    _, last, totals = queue[0]
    window = np.zeros(len(sizes), np.int64)
    open_parts = [(last, np.arange(windows))]
    while open_parts:
        part, names = open_parts.pop()
        if part < len(sizes):
            window[part] = names[-1]
            continue
        left, right, order = divisions[part]
        own = np.empty(windows, np.int64)
        own[order] = names
        open_parts += [(left, own), (right, own[::-1])]
    return window, int(totals[-1])


def balanced_windows(sizes: list[int], capacity: int) -> np.ndarray:
    """The window of each size, in as few near-equal windows as differencing fits into the capacity."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        window, fullest = divide(sizes, windows)
        if fullest <= capacity:
            return window
        windows += 1


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = 4096, longest_piece: int = 1024, block_windows: int = 256) -> DataFrame:
    """Cut every document into pieces and give each piece a place in a sequence.

    A document is its tokens followed by ``end_id``. As many whole sequences as
    it fills are cut off first; the rest is cut into equal pieces of at most
    ``longest_piece`` tokens, which are then balanced over shared sequences.

    Returns one row per piece: ``doc_id``, ``start`` (tokens before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``ids``, the token ids as little-endian unsigned 32-bit numbers. A null text
    is an empty one and packs as its end token alone. Repeated rows are packed
    each on its own. Other columns of the input are left out. An empty table
    gives no pieces.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    require_blank_free(definition)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()
    docs = docs.select(doc_id, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_table(shared.value, TokenIds)
        sequence = TaskContext.get().partitionId() << 40

        def rows(pieces: list[tuple], windows: list[int]) -> pa.RecordBatch:
            """Lay pieces (id, start, ids, doc tokens) one after another in their windows."""
            nonlocal sequence
            filled: dict[int, int] = {}
            offsets, sequences = [], []
            for (_, _, ids, _), window in zip(pieces, windows, strict=True):
                offsets.append(filled.get(window, 0))
                filled[window] = offsets[-1] + len(ids) // 4
                sequences.append(sequence + window)
            sequence += max(windows) + 1
            names, starts, ids, totals = zip(*pieces, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(names, id_type), pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(totals, pa.int64()), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64()),
                 pa.array(ids, pa.binary())],
                names=[doc_id, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        def close(block: list[tuple]) -> pa.RecordBatch:
            return rows(block, balanced_windows([len(x[2]) // 4 for x in block], capacity).tolist())

        id_type = pa.int64()
        full: list[tuple] = []
        block: list[tuple] = []
        waiting = 0
        for batch in batches:
            id_type = batch.column(0).type
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = b"".join(map(words.__getitem__, (value.as_py() or "").encode().split())) + end
                total = len(ids) // 4
                whole = total // capacity * capacity
                full += [(name, at, ids[4 * at:4 * (at + capacity)], total) for at in range(0, whole, capacity)]
                parts = -(-(total - whole) // longest_piece)
                cuts = [whole + (total - whole) * i // max(parts, 1) for i in range(parts + 1)]
                block += [(name, a, ids[4 * a:4 * b], total) for a, b in zip(cuts, cuts[1:])]
                waiting += total - whole
                if len(full) >= block_windows:
                    yield rows(full, list(range(len(full))))
                    full = []
                if waiting >= block_windows * capacity:
                    yield close(block)
                    block, waiting = [], 0
        if full:
            yield rows(full, list(range(len(full))))
        if block:
            yield close(block)

    return docs.mapInArrow(run, f"`{doc_id}` {docs.schema[doc_id].dataType.simpleString()}, {PIECES}")

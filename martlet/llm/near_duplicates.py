"""Group near-duplicate documents by the distance of their SimHash fingerprints.

Fingerprints within ``radius`` bits are found by meeting in the middle: each
fingerprint is put under every value within half the distance, so any two that
are close enough share one of these values and meet after one shuffle.

A whole 64-bit fingerprint has 2,081 values within two bits. Split into two
halves, one half of a close pair differs in at most two bits, and each half has
only 33 values within one bit. Pairs that meet are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.batches import stored, utf8, with_batch_columns
from martlet.llm.components import connected_components

SEED = 42
SMALL_RUN = 8


def simhash(text: bytes, words: int) -> int:
    """The signed 64-bit fingerprint: a bit is set if over half of the shingle hashes set it.

    Shingles are runs of ``words`` words (ASCII letters made lower case, ASCII
    white space between), repeats included; a shorter text is one shingle and a
    text without words has fingerprint 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(x) + 1 for x in parts])
    starts = [0, *ends[:max(len(parts) - words, 0)].tolist()]
    stops = (ends[min(words, len(parts)) - 1:] - 1).tolist()
    digest, set_bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), 65536):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[i:i + 65536], stops[i:i + 65536])], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, words: int, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the SimHash of each text as a long; a null text counts as empty."""
    at = docs.columns.index(text)
    return with_batch_columns(docs, f"{name} long", lambda: lambda batch: [[simhash(x, words) for x in utf8(batch.column(at))]])


def ball_masks(radius: int, blocks: int) -> list[tuple[int, int, int]]:
    """(block, bits kept, bits flipped) for every value within half a block's share of the radius."""
    width, half = 64 // blocks, -(-(radius // blocks) // 2)
    masks = []
    for block in range(blocks):
        bits = range(block * width, 64 if block == blocks - 1 else (block + 1) * width)
        kept = sum(1 << i for i in bits)
        masks += [(block, kept, sum(1 << i for i in flipped)) for n in range(half + 1) for flipped in combinations(bits, n)]
    return masks


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _close_in_large_run(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all close values: each is compared only with those not reached yet."""
    links, left = [], values
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            value = queue.pop()
            near = np.bitwise_count(left ^ value) <= radius
            found, left = left[near], left[~near]
            queue += list(found)
            links += [(value, x) for x in found]
    return links


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links between close fingerprints that stand under the same value, from rows sorted by it."""
    def close(block: np.ndarray, value: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, (value[1:] != value[:-1]) | (block[1:] != block[:-1])])
        sizes = np.diff(np.r_[starts, len(value)])
        run = np.repeat(np.arange(len(starts)), sizes)
        small = np.repeat(sizes <= SMALL_RUN, sizes)
        found = []
        for k in range(1, min(SMALL_RUN, len(value))):
            i = np.flatnonzero((run[k:] == run[:-k]) & small[k:])
            i = i[np.bitwise_count(prints[i + k] ^ prints[i]) <= radius]
            found.append(np.stack([prints[i], prints[i + k]], axis=1))
        for r in np.flatnonzero(sizes > SMALL_RUN):
            links = _close_in_large_run(prints[starts[r]:starts[r] + sizes[r]], radius)
            found.append(np.array(links, np.uint64).reshape(-1, 2))
        links = np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), np.uint64)
        return pa.RecordBatch.from_arrays([pa.array(links[:, i].astype(np.int64)) for i in (0, 1)], names=["a", "b"])

    waiting: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        block, value = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        prints = batch.column(2).to_numpy(zero_copy_only=False).astype(np.uint64)
        last = np.flatnonzero((value != value[-1]) | (block != block[-1]))
        cut = last[-1] + 1 if len(last) else 0  # the last run may go on in the next batch
        goes_on = not waiting or (waiting[0][0][-1] == block[0] and waiting[0][1][-1] == value[0])
        if not goes_on:
            yield close(*map(np.concatenate, zip(*waiting)))
            waiting = []
        if cut:
            yield close(*map(np.concatenate, zip(*waiting, [block[:cut], value[:cut], prints[:cut]])))
            waiting = []
        waiting.append([block[cut:], value[cut:], prints[cut:]])
    if waiting:
        yield close(*map(np.concatenate, zip(*waiting)))


def fingerprint_links(prints: DataFrame, radius: int, blocks: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Any two such fingerprints are joined by a chain of links; not every pair
    has its own. ``blocks=1`` shares values of the whole fingerprint: more rows
    to shuffle, but no other pairs meet, which pays off beyond some ten billion
    distinct fingerprints.
    """
    masks = F.array(*(F.struct(F.lit(b).alias("block"), F.lit(_signed(k)).alias("kept"), F.lit(_signed(f)).alias("flipped"))
                      for b, k, f in ball_masks(radius, blocks)))
    placed = (prints.select("fingerprint", F.explode(masks).alias("m"))
              .select("m.block", F.col("fingerprint").bitwiseAND(F.col("m.kept")).bitwiseXOR(F.col("m.flipped")).alias("value"),
                      "fingerprint"))
    return (placed.repartition("block", "value").sortWithinPartitions("block", "value", "fingerprint")
            .mapInArrow(lambda batches: _links(batches, radius), "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, words: int = 4, radius: int = 4, doc_id: str = "doc_id", text: str = "text",
                          blocks: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long), ``component_id``, ``text_hash`` and ``is_first`` of each document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id that can be reached over links, the
    document's own included. Equal fingerprints count as one node, so a large
    group of copies costs no more than one document. Texts without words have
    fingerprint 0 and are linked like any other. Repeated rows each get a row.
    A null id never is a ``component_id`` unless its group has no other.

    ``is_first`` marks the document that stands for its group: the one with the
    smallest id and, where different texts share that id, the smallest
    ``text_hash``. Only exact repeats of that row are marked besides it.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    thin = stored(with_fingerprints(texts, words).drop("text"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    nodes = stored(thin.groupBy("fingerprint").agg(F.min(place).alias("first")))
    roots = connected_components(fingerprint_links(nodes, radius, blocks))
    rooted = nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("least"))
    of_print = rooted.join(groups, "root").select("fingerprint", "least")
    return thin.join(of_print, "fingerprint").select(
        "doc_id", "fingerprint", F.col("least.doc_id").alias("component_id"), "text_hash", place.eqNullSafe(F.col("least")).alias("is_first"))


def first_of_each_group(docs: DataFrame, words: int = 4, radius: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row, with all its columns, of each group of near-duplicates: see ``is_first`` above.

    Of exact repeats of that row any one stays.
    """
    first = (near_duplicate_groups(docs, words, radius, doc_id, text).filter("is_first")
             .select(F.col("doc_id").alias("__first_id"), F.col("text_hash").alias("__first_hash")))
    hashed = docs.withColumn("__hash", F.xxhash64(text))
    same = (F.col("__hash") == F.col("__first_hash")) & F.col(doc_id).eqNullSafe(F.col("__first_id"))
    return hashed.join(first, same, "left_semi").dropDuplicates([doc_id, "__hash"]).drop("__hash")

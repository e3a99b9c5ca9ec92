"""Remove passages that occur earlier in the corpus, by lines or by sentences.

A text is cut into segments (lines or sentences) that, joined again, are the
text. Windows of consecutive segments are hashed and counted over the whole
corpus. Every window that has an earlier occurrence marks the segments it
covers, and marked segments are removed. The first occurrence of every window,
in the order of ids and positions, stays, so no passage is lost altogether.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.batches import stored, with_batch_columns

# The windows of a text: (first segment, last segment, content).
Windows = Callable[[list[str]], list[tuple[int, int, str]]]

_FULL_WIDTH_MARKS = "。！？｡，、；：､"
_CLAUSE = re.compile(rf"[^.!?\n,;:{_FULL_WIDTH_MARKS}]*[.!?,;:{_FULL_WIDTH_MARKS}]*\s*")
# Gives the same for texts without full-width marks, in much less time.
_PLAIN_CLAUSE = re.compile(r"[^.!?\n,;:]*[.!?,;:]*\s*")
# The words after which a clause may also be cut between words.
LONG_CLAUSE = 16

# Scripts without blanks between words: Thai to Burmese, Khmer, Chinese and Japanese with their punctuation.
_UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u3001-\u312f\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff01-\uff9f\U00020000-\U0003ffff"
# Vowel signs and the like, which stay with the character before them.
_MARKS = "".join(chr(i) for i in (*range(0xe00, 0x10a0), *range(0x1780, 0x1800), 0x3099, 0x309a) if unicodedata.category(chr(i))[0] == "M")
_CHARACTER = re.compile(f"[{_UNSPACED}][{_MARKS}]*")
# A word or, in those scripts, a character.
_WORD = re.compile(rf"\s*(?:[{_UNSPACED}][{_MARKS}]*|[^\s{_UNSPACED}]+)\s*")
_SPACED_WORD = re.compile(r"\s*\S+\s*")


def lines(text: str) -> list[str]:
    """The lines, each with its line feed."""
    *ended, last = text.split("\n")
    return [x + "\n" for x in ended] + [last] * bool(last)


def _is_spaced(text: str) -> bool:
    """Whether blanks separate all words."""
    return text.isascii() or not _CHARACTER.search(text)


def _half_words(text: str, words: int) -> int:
    """Twice the number of words, of which ``words`` are separated by blanks; a character of a script without blanks is half a word."""
    if text.isascii() or not (characters := len(_CHARACTER.findall(text))):
        return 2 * words
    return 2 * len(_WORD.findall(text)) - characters


def _pieces(clause: str, spaced: bool) -> list[str]:
    """Cut after about every eighth word from the 16th on, chosen by the word itself and so alike in every text."""
    if spaced:
        words = _SPACED_WORD.findall(clause)
        ends = [i for i, word in enumerate(words[LONG_CLAUSE - 1:], LONG_CLAUSE) if crc32(word.strip().encode()) % 8 == 0]
        return ["".join(words[i:j]) for i, j in zip([0, *ends], [*ends, len(words)], strict=True) if i < j]
    pieces, size = [""], 0
    for word in _WORD.findall(clause):
        pieces[-1] += word
        word = word.strip()
        size += 1 if _CHARACTER.fullmatch(word) else 2
        if size >= 2 * LONG_CLAUSE and crc32(word.encode()) % 8 == 0:
            pieces.append("")
    return [x for x in pieces if x]


def sentences(text: str) -> list[str]:
    """The sentences, cut into clauses, each with the white space after it.

    Segments end with a full stop, exclamation or question mark, comma, semicolon
    or colon, their full-width forms or a line break. Whatever a sentence's length, its
    marks cut it, and between words it is cut only where the last 16 have no mark.
    So a passage is cut alike in all texts from its first mark or 16th word on,
    whatever stands before it. In scripts without blanks between words, two
    characters count as a word.
    """
    spaced = _is_spaced(text)
    wide = not text.isascii() and any(x in text for x in _FULL_WIDTH_MARKS)
    found: list[str] = []
    for clause in (_CLAUSE if wide else _PLAIN_CLAUSE).findall(text):
        plain = clause.isascii()
        # Clauses of too few words are never cut.
        if plain and clause.count(" ") < LONG_CLAUSE - 1 or spaced and not plain and len(clause.split()) < LONG_CLAUSE or clause.isspace():
            found.append(clause)
        else:
            found += _pieces(clause, spaced or plain)
    return [x for x in found if x]


def line_windows(segments: list[str], lines: int = 3) -> list[tuple[int, int, str]]:
    """All runs of three lines, blank lines aside and white space around lines ignored."""
    filled = [(i, x.strip()) for i, x in enumerate(segments) if not x.isspace()]
    return [(filled[i][0], filled[i + lines - 1][0], "\n".join(x for _, x in filled[i:i + lines]))
            for i in range(len(filled) - lines + 1)]


def sentence_windows(segments: list[str], sentences: int = 2, least_words: int = 16) -> list[tuple[int, int, str]]:
    """From each segment on and up to each segment, the shortest run of ``sentences`` or more with at least ``least_words`` words.

    So the runs within a repeated passage reach from its first sentence to its last.
    """
    words = [x.split() for x in segments]
    n = len(words)
    texts = [" ".join(x) for x in words]
    whole = " ".join(texts)
    if _is_spaced(whole):
        sizes = np.cumsum([0, *(2 * len(w) for w in words)])
    else:
        sizes = np.cumsum([0, *(_half_words(x, len(w)) for x, w in zip(segments, words, strict=True))])
    ends = np.maximum(np.searchsorted(sizes, sizes[:-1] + 2 * least_words), np.arange(n) + sentences)
    starts = np.minimum(np.searchsorted(sizes, sizes - 2 * least_words, "right") - 1, np.arange(n + 1) - sentences)
    # Where a run from some sentence on ends, the shortest run up to there is one of those.
    starts[ends[ends <= n]] = -1
    at = [0, *accumulate(len(x) + 1 for x in texts)]
    runs = [*enumerate(ends.tolist()), *((start, end) for end, start in enumerate(starts.tolist()) if start >= 0)]
    return [(i, end - 1, whole[at[i]:at[end] - 1]) for i, end in runs if end <= n and words[i]]


def _bits(hashes: DataFrame) -> np.ndarray:
    """A bitmap in which the bit of each hash, its value modulo the number of bits, is set; at most 16 MB."""
    size = 1 << min(27, max(20, (16 * hashes.count()).bit_length()))
    place = F.pmod("window", F.lit(size))
    rows = (hashes.groupBy(F.shiftright(place, 15).alias("part"))
            .agg(F.bitmap_construct_agg(F.pmod(place, F.lit(1 << 15))).alias("bits")).collect())
    bits = np.zeros((size >> 15, 1 << 12), np.uint8)
    for row in rows:
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _occurrences(docs: DataFrame, segment: Callable[[str], list[str]], windows: Windows,
                 among: Broadcast[np.ndarray] | None = None) -> DataFrame:
    """One row per window: its hash, its document (id and hash of the text), first and last segment.

    With ``among``, windows whose bit isn't set in it are left out.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = [(row, *w) for row, text in enumerate(part.column(2)) for w in windows(segment(text.as_py() or ""))]
                rows, first, last, content = zip(*found) if found else ((), (), (), ())
                hashes = np.fromiter((xxhash.xxh64_intdigest(x) for x in content), np.uint64, len(content)).astype(np.int64)
                places = [np.array(x, np.int64) for x in (rows, first, last)]
                if among is not None:
                    bit = hashes & (8 * len(among.value) - 1)
                    wanted = (among.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
                    hashes, places = hashes[wanted], [x[wanted] for x in places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes), *(part.column(i).take(pa.array(places[0])) for i in (0, 1)),
                     *(pa.array(x.astype(np.int32)) for x in places[1:])],
                    names=["window", "doc_id", "text_hash", "first", "last"])

    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
            .mapInArrow(run, f"window long, doc_id {id_type}, text_hash long, first int, last int"))


def remove_repeats(docs: DataFrame, segment: Callable[[str], list[str]], windows: Windows, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Cut later occurrences of repeated windows out of ``text``; add ``n_segments`` and ``n_removed``.

    Rows and other columns stay, also documents of which nothing is left; a null
    text stays null. Rows equal in id and text are the same document: they are
    not cut because of each other, and each gets the same result. Documents too
    short for one window are left alone. Ids can be of any type that has an
    order; null ids come first.
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = _occurrences(keyed, segment, windows)
    place = F.struct("doc_id", "text_hash", "first")
    # Counted and reduced to the first place within each map task before the shuffle.
    # Stored, so that the join below shuffles both sides itself and can split a very common window.
    repeated = stored(found.groupBy("window").agg(F.min(place).alias("origin"), F.count("*").alias("n"))
                      .filter("n > 1").select("window", "origin"))
    # Of the other windows, few reach the shuffle of the join.
    among = docs.sparkSession.sparkContext.broadcast(_bits(repeated))
    later = _occurrences(keyed, segment, windows, among).join(repeated, "window").filter(place > F.col("origin"))
    cuts = (later.groupBy(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
            .agg(F.collect_set(F.struct("first", "last")).alias("__cuts")))
    joined = docs.join(cuts, (F.xxhash64(text) == F.col("__hash")) & F.col(doc_id).eqNullSafe(F.col("__id")), "left").drop("__id", "__hash")
    text_at, cuts_at = joined.columns.index(text), joined.columns.index("__cuts")

    def compute():
        def cut(value: str | None, spans: list[dict] | None) -> tuple:
            parts = segment(value or "")
            if not spans:
                return value, len(parts), 0
            change = np.zeros(len(parts) + 1, np.int64)
            for span in spans:
                change[span["first"]] += 1
                change[span["last"] + 1] -= 1
            kept = np.cumsum(change)[:-1] == 0
            return "".join(x for x, keep in zip(parts, kept, strict=True) if keep), len(parts), int((~kept).sum())

        def each(batch: pa.RecordBatch) -> list:
            rows = [cut(t.as_py(), c.as_py()) for t, c in zip(batch.column(text_at), batch.column(cuts_at), strict=True)]
            return [list(x) for x in zip(*rows)] or [[], [], []]

        return each

    cleaned = with_batch_columns(joined, f"`{text}` string, n_segments long, n_removed long", compute).drop("__cuts")
    return cleaned.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_segments", "n_removed")), "n_segments", "n_removed")


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove lines covered by a run of three lines that occurs earlier. See ``remove_repeats``."""
    return remove_repeats(docs, lines, line_windows, doc_id, text)


def remove_repeated_sentences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = 16) -> DataFrame:
    """Remove clauses and sentences covered by a run of them that occurs earlier. See ``remove_repeats``.

    Runs have two or more segments and at least ``least_words`` words, so that
    common phrases stay. With 0, every repeated run of two segments goes.
    """
    return remove_repeats(docs, sentences, partial(sentence_windows, least_words=least_words), doc_id, text)

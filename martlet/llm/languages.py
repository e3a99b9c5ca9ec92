"""Tell the language of texts by how well they compress.

Each language has a dictionary of labelled text. A text in that language shares
more words and syllables with it than with others and so compresses to fewer
bytes. Long texts are compressed piece by piece, so that every part has the same
say, wherever it stands.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.batches import with_batch_columns

UNKNOWN = "und"
LEVEL = 6
PIECE_CHARACTERS = 1000
BLOCK_BYTES = 4096
_OTHERS = regex.compile(r"[^\p{L}\p{M}]+")
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class Languages:
    """The dictionary of each language, those with the most labelled texts first."""

    dictionaries: dict[str, bytes]

    def compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        made = {}
        for lang, content in self.dictionaries.items():
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=LEVEL)
            made[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False, write_dict_id=False)
        return made


def only_letters(text: str) -> bytes:
    """The words in small letters with one blank before, between and after; all else tells no language."""
    return f" {_OTHERS.sub(' ', text.lower()).strip()} ".encode()


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", dictionary_bytes: int = 65536,
                    most_languages: int = 200) -> Languages:
    """Make a dictionary of ``dictionary_bytes`` for each language from a sample of its labelled texts.

    The sample is drawn by hash from all pieces of all texts, each distinct piece once,
    so copies and long texts don't fill it and it stays the same however the rows
    are spread. Only about three times the dictionaries' size reaches the driver.
    Rows without text or language teach nothing. Of more than ``most_languages``
    labels the most frequent are learnt.
    """
    known = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).filter("lang IS NOT NULL AND text <> ''")
    sizes = (known.groupBy("lang").agg(F.count("*").alias("texts"), F.sum(F.ceil(F.length("text") / PIECE_CHARACTERS)).alias("pieces"))
             .orderBy(F.desc("texts"), "lang").limit(most_languages).collect())
    if not sizes:
        return Languages({})
    wanted = 3 * -(-dictionary_bytes // PIECE_CHARACTERS)
    shares = labelled.sparkSession.createDataFrame([(r.lang, min(1.0, wanted / r.pieces)) for r in sizes], "lang string, share double")
    place = F.pmod(F.xxhash64("piece"), F.lit(1 << 31)) / (1 << 31)
    pieces = known.select("lang", F.explode(F.regexp_extract_all("text", F.lit(f"(?s)(.{{1,{PIECE_CHARACTERS}}})"))).alias("piece"))
    sample = (pieces.withColumn("place", place).join(F.broadcast(shares), "lang").filter("place < share")
              .select("lang", "place", "piece").distinct().collect())
    parts: dict[str, list[bytes]] = {r.lang: [] for r in sizes}
    for row in sorted(sample):
        parts[row.lang].append(only_letters(row.piece))
    return Languages({k: b"".join(v)[:dictionary_bytes] for k, v in parts.items()})


def identify_languages(docs: DataFrame, languages: Languages, text: str = "text", least_margin: float = 0.02) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to each document, from its whole text alone.

    ``score`` is the share of bytes that the best language saves against the next
    best, 0 to 1. A text whose score is below ``least_margin`` is too close to call:
    it is ``rejected``, and ``lang_pred`` still names the better guess (of equal
    sizes, the language with more labelled texts). Texts that are null or have no
    letter are ``und``, rejected, with score 0. Rows and other columns stay; input
    columns named like an added one are replaced.
    """
    at = docs.columns.index(text)

    def compute():
        compressors = languages.compressors()

        def judge(value: str | None) -> tuple[str, float, bool]:
            if not (value and compressors and _LETTER.search(value)):
                return UNKNOWN, 0.0, True
            words = only_letters(value)
            blocks = [words[i:i + BLOCK_BYTES] for i in range(0, len(words), BLOCK_BYTES)]
            sizes = {lang: sum(len(c.compress(x)) for x in blocks) for lang, c in compressors.items()}
            best = min(sizes, key=sizes.__getitem__)
            score = 1 - sizes[best] / min((n for lang, n in sizes.items() if lang != best), default=len(words) + sizes[best])
            return best, score, score < least_margin

        def each(batch: pa.RecordBatch) -> list:
            return [list(x) for x in zip(*(judge(x.as_py()) for x in batch.column(at)))] or [[], [], []]

        return each

    return with_batch_columns(docs, "lang_pred string, score double, rejected boolean", compute)

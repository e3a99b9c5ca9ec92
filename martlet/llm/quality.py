"""Filter documents by quality measures with limits learnt from each language and source.

What is normal differs between sources, so nothing but the shortest texts and
texts that repeat themselves are judged by fixed rules. For all else, quantile
sketches of each measure are built per language and source, steadied by the
merged sketches of the language where a source is small, and turned into limits
far outside the group's own spread. The limits are joined back to the documents.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.batches import broadcast_if_small, stored, with_batch_columns

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
MEASURED = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"

# Each judged measure with the least spread that its limits assume: a group in
# which a measure hardly varies still tolerates this much variation.
MEASURES = {"word_length": 0.25, "symbols_per_word": 0.03, "dup_lines_per_line": 0.1}
QUARTILES = [0.25, 0.5, 0.75]
SPREADS = 13.0
# A group of so many documents is judged half by its own quartiles, half by those of its language.
STEADY_GROUP = 50
STEADY_WORDS = 60


def repeated_words(words: list[bytes], run: int = 5) -> int:
    """Words that lie in a run of ``run`` words which the text has twice or more."""
    runs = list(zip(*(words[i:] for i in range(run))))
    if len(set(runs)) == len(runs):
        return 0
    counts = Counter(runs)
    total = covered = 0
    for i, x in enumerate(runs):
        if counts[x] > 1:
            total += i + run - max(i, covered)
            covered = i + run
    return total


def measure(text: str) -> tuple[int, ...]:
    """The values of ``MEASURED``; a word is any run of characters other than ASCII white space."""
    data = text.encode()
    words = data.split()
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines))


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of ``MEASURED`` to each document; a null text has no words."""
    at = docs.columns.index(text)

    def compute():
        def each(batch: pa.RecordBatch) -> list:
            rows = [measure(x.as_py() or "") for x in batch.column(at)]
            return [list(x) for x in zip(*rows)] or [[]] * 6

        return each

    return with_batch_columns(docs, MEASURED, compute)


def _values() -> dict[str, Column]:
    """The judged measures of a row; null where it has no words. Rounded, so that limits are steady."""
    return {"word_length": F.round(F.try_divide("word_chars", "n_words"), 2),
            "symbols_per_word": F.round(F.try_divide("n_symbols", "n_words"), 2),
            "dup_lines_per_line": F.round(F.try_divide("n_dup_lines", "n_lines"), 2)}


def learn_limits(measured: DataFrame, lang: str, source: str) -> DataFrame:
    """One row per language and source with the normal ``middle`` and tolerated ``width`` of each measure.

    The quartiles of a group's sketch are blended with those of its language's
    merged sketches, and these with those of all documents: the more documents a
    group has, the more its own count, without a size at which that jumps. The
    spread is the smaller distance from the median to a quartile, so junk that
    makes up less than half of a group does not stretch what is normal there.
    """
    sketch = [F.kll_sketch_agg_double(v.cast("double"), F.lit(800)).alias(k) for k, v in _values().items()]
    groups = (measured.filter("n_words > 0").groupBy(F.col(lang).alias("lang"), F.col(source).alias("source"))
              .agg(F.count("*").alias("n"), *sketch))
    groups = stored(groups)
    merged = [F.kll_merge_agg_double(k).alias(f"{k}_wide") for k in MEASURES]
    languages = groups.groupBy(F.col("lang").alias("of")).agg(F.sum("n").alias("n_wide"), *merged)
    everything = groups.agg(*merged).filter(F.lit(groups.limit(1).count() > 0)).collect()
    limits = groups.join(languages, F.col("lang").eqNullSafe(F.col("of")))

    def quartiles(sketch: Column) -> Column:
        return F.kll_sketch_get_quantile_double(sketch, F.array(*map(F.lit, QUARTILES)))

    def blend(own: Column, wide: Column, n: str) -> Column:
        share = F.col(n) / (F.col(n) + STEADY_GROUP)
        return F.zip_with(own, wide, lambda a, b: a * share + b * (1 - share))

    for k, least in MEASURES.items():
        whole = F.lit(bytes(everything[0][f"{k}_wide"]) if everything else None)
        wide = blend(quartiles(F.col(f"{k}_wide")), quartiles(whole), "n_wide")
        limits = limits.withColumn("q", blend(quartiles(F.col(k)), wide, "n"))
        spread = F.greatest(F.least(F.col("q")[1] - F.col("q")[0], F.col("q")[2] - F.col("q")[1]), F.lit(least / 2))
        limits = limits.withColumn(k, F.struct(F.col("q")[1].alias("middle"), (spread * SPREADS).alias("width")))
    return limits.select("lang", "source", *MEASURES)


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to each document.

    ``base_failed``: fewer than 10 words, or over a fifth of the words in
    repeated runs of five. Other documents are kept if every measure lies within
    the limits of their language and source. Null languages and sources are
    groups like any other. Rows and other columns stay; input columns named like
    an added one are replaced.
    """
    measured = with_measures(docs, text)
    limits = stored(learn_limits(with_measures(docs.select(text, lang, source), text), lang, source))
    limits = limits.select(F.col("lang").alias("__lang"), F.col("source").alias("__source"),
                           F.struct(*limits.columns[2:]).alias("__limits"))
    joined = measured.join(broadcast_if_small(limits, row_bytes=1000),
                           F.col(lang).eqNullSafe(F.col("__lang")) & F.col(source).eqNullSafe(F.col("__source")), "left")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    within = F.lit(True)
    # The mean word length of a few words strays further than that of many.
    slack = {"word_length": F.greatest(F.lit(1.0), F.sqrt(STEADY_WORDS / F.col("n_words")))}
    for k, value in _values().items():
        width = F.col(f"__limits.{k}.width") * slack.get(k, F.lit(1.0))
        within = within & (F.abs(value - F.col(f"__limits.{k}.middle")) <= width)
    return (joined.withColumn("base_failed", failed).withColumn("kept", ~failed & F.coalesce(within, F.lit(False)))
            .drop("__limits", "__lang", "__source"))

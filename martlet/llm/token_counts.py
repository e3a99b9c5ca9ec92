"""Token counts of whole texts without a shuffle.

Two tiers of lookup run inside each map task. A compact table of frequent
words and their token counts is sent to every worker: the entries of the
tokenizer's own vocabulary, so its size is bounded by the vocabulary and not by
the corpus. Words it lacks are encoded by the tokenizer library once per
worker and then come from the worker's cache.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from martlet.llm.batches import with_batch_columns
from martlet.llm.vocabulary import LONGEST_KEPT_WORD, TokenCounts, blank_led_words, require_blank_led, word_table


def frequent_word_counts(definition: str) -> dict[str, int]:
    """Token counts of every vocabulary entry that can be a word of ``blank_led_words``."""
    tokenizer = Tokenizer.from_str(definition)
    words = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    words = [w for w in words if 0 < len(w) <= LONGEST_KEPT_WORD and re.fullmatch(r" ?\S+", w) and "\ufffd" not in w]
    return {w: len(x.ids) for w, x in zip(words, tokenizer.encode_batch(words, add_special_tokens=False), strict=True)}


def with_token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text, as the tokenizer library counts them.

    No begin, end or padding tokens are counted and nothing is truncated; a
    special token's own string inside a text counts as that one token. A null
    or empty text has 0 tokens. Rows, their order and all other columns stay;
    a column already called ``name`` is replaced. The tokenizer file is read
    here once and travels with the job, so workers need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    require_blank_led(definition)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((definition, frequent_word_counts(definition)))
    at = docs.columns.index(text)

    def compute():
        definition, frequent = shared.value
        others = word_table(definition, TokenCounts)

        def count(value: str | None) -> int:
            words = blank_led_words(value or "")
            known = list(map(frequent.get, words))
            missed = [w for w, n in zip(words, known, strict=True) if n is None]
            return sum(filter(None, known)) + sum(map(others.__getitem__, missed))

        return lambda batch: [[count(x.as_py()) for x in batch.column(at)]]

    return with_batch_columns(docs, f"{name} long", compute)

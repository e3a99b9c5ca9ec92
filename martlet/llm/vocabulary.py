"""Exact token ids and counts of a tokenizer file, word by word.

Both supported kinds of tokenizer never join characters across certain blanks,
so a text can be cut there into words, each word encoded by the tokenizer
library once, and the result looked up ever after. Natural text repeats its
words, which makes this many times faster than encoding whole texts.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct

from tokenizers import Tokenizer

LONGEST_KEPT_WORD = 64
MOST_KEPT_WORDS = 1_000_000

# Letters of Latin-1, and what may follow them without joining their piece.
_LETTERS_AND_MARK = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,]?)")
_BLANK_RUN = re.compile(r" \s")
_WORD_START = re.compile(r" (?=\S)")


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes of Latin-1 stand for themselves; the others take the
    characters from code point 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (i for i in range(256) if i not in printable)
    return {i: chr(i) for i in printable} | {i: chr(256 + n) for n, i in enumerate(others)}


class WordTable(dict):
    """Word -> a value computed once and kept.

    Emptied when it holds ``MOST_KEPT_WORDS``, so a worker's memory stays bounded;
    very long words are computed each time.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word):
        value = self.compute(word)
        if len(word) <= LONGEST_KEPT_WORD:
            if len(self) >= MOST_KEPT_WORDS:
                self.clear()
            self[word] = value
        return value


class TokenCounts(WordTable):
    """A word (string) -> its number of tokens."""

    def compute(self, word: str) -> int:
        return len(self.tokenizer.encode(word, add_special_tokens=False).ids)


class TokenIds(WordTable):
    """A word (UTF-8) between white space -> its token ids as little-endian unsigned 32-bit numbers.

    For tokenizers that make text lower case and split letters from punctuation:
    a capitalised word has the ids of the small one, and a full stop or comma
    after letters adds its own. Only new runs of small letters are then encoded.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self.characters = byte_characters()

    def compute(self, word: bytes) -> bytes:
        text = word.decode()
        parts = _LETTERS_AND_MARK.fullmatch(text)
        if parts is None:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        elif parts[2] or parts[1] != parts[1].lower():
            return self[parts[1].lower().encode()] + (self[parts[2].encode()] if parts[2] else b"")
        else:
            ids = [x.id for x in self.tokenizer.model.tokenize(word.decode("latin-1").translate(self.characters))]
        return struct.pack(f"<{len(ids)}I", *ids)


_tables: dict[tuple[str, type], WordTable] = {}


def word_table(definition: str, kind: type[WordTable]) -> WordTable:
    """The table of a tokenizer definition; one per Python worker, kept between tasks."""
    key = hashlib.sha256(definition.encode()).hexdigest(), kind
    if key not in _tables:
        _tables[key] = kind(Tokenizer.from_str(definition))
    return _tables[key]


def _without_blanks(settings: dict) -> bool:
    return not any(re.search(r"\s", x["content"]) or x["lstrip"] or x["rstrip"] or x["single_word"]
                   for x in settings["added_tokens"])


def require_blank_led(definition: str) -> None:
    """Raise unless words may be cut before a blank (byte-level BPE, blanks kept)."""
    settings = json.loads(definition)
    splitter = settings["pre_tokenizer"] or {}
    if not (splitter.get("type") == "ByteLevel" and splitter.get("use_regex") and not splitter.get("add_prefix_space")
            and not settings["normalizer"] and not settings["post_processor"] and _without_blanks(settings)):
        raise ValueError("word-wise counting needs a plain byte-level BPE tokenizer")


def require_blank_free(definition: str) -> None:
    """Raise unless the tokenizer is of the kind that ``TokenIds`` describes."""
    settings = json.loads(definition)
    normal = settings["normalizer"] or {}
    kinds = {x["type"] for x in normal.get("normalizers", [normal]) if x}
    if not (settings["model"].get("end_of_word_suffix") and "Lowercase" in kinds and kinds <= {"NFC", "Replace", "Lowercase"}
            and not settings["post_processor"] and _without_blanks(settings)):
        raise ValueError("word-wise encoding needs a lower-case BPE tokenizer with word ends")


def blank_led_words(text: str) -> list[str]:
    """Cut before each single blank that starts a word; joined, they are the text.

    A byte-level BPE tokenizer always starts a new piece at a blank followed by
    a non-blank, whatever stands before it, so the pieces encode independently.
    """
    spread = text[-1:] == " " or _BLANK_RUN.search(text)
    first, *rest = _WORD_START.split(text) if spread else text.split(" ")
    words = [" " + x for x in rest]
    return [first, *words] if first else words

"""Line-first cleaning: judge each line, remove the ones that fail, reject documents that lose too much text."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from donorflow.llm.texts import text_udf, with_fields

ASCII_SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
#: Phrases of page furniture: consent banners, footers and sign-up boxes.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript",
    "privacy policy", "sign up for our newsletter", "terms of service", "terms of use", "use of cookies",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line and document rules; shares are between 0 and 1."""

    min_words: int = 50
    max_repeated_words: float = 0.5
    max_symbol_words: float = 0.2
    max_shouted_words: float = 0.3
    min_separators: int = 3
    max_separator_words: float = 0.2
    fragment_words: int = 4
    boilerplate_words: int = 12
    max_lost_text: float = 0.5


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Number of words inside windows of `width` words that occur at least twice in the list."""
    if len(words) <= width:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    codes = ids[: len(ids) - width + 1]
    for k in range(1, width):
        codes = np.unique(codes, return_inverse=True)[1] * len(numbers) + ids[k : len(ids) - width + 1 + k]
    _, which, counts = np.unique(codes, return_inverse=True, return_counts=True)
    inside = np.zeros(len(words), bool)
    repeated = counts[which] > 1
    for k in range(width):
        inside[k : k + len(repeated)] |= repeated
    return int(inside.sum())


def line_fails(line: bytes, rules: LineRules) -> bool:
    """Whether one line breaks a punctuation, navigation or boilerplate rule. Blank lines pass."""
    words = line.split()
    if not words:
        return False
    n = len(words)
    symbols = len(line) - len(line.translate(None, SYMBOLS))
    if symbols > 2 and sum(w.translate(None, SYMBOLS) != w for w in words) > rules.max_symbol_words * n:
        separators = sum(w in (b"|", b">", b"<", b">>") for w in words)
        others = symbols > separators and sum(
            w[-1:] in SYMBOLS and len(w) > 1 for w in words
        ) > rules.max_symbol_words * n
        if others or separators >= rules.min_separators and separators > rules.max_separator_words * n:
            return True
    if line.count(b"!!") + line.count(b"??") > max(2, rules.max_shouted_words * n):
        return True
    if n < rules.fragment_words and not re.search(rb"[.!?:;,\"')\]\x80-\xff]\s*$", line):
        return True  # a menu entry or label, not a sentence
    if n <= rules.boilerplate_words:
        lowered = line.lower()
        return any(phrase.encode() in lowered for phrase in BOILERPLATE)
    return False


def clean_text(text: bytes, rules: LineRules = LineRules()) -> tuple:
    """Counts over the whole text, the text without failing lines, and the verdict on the document."""
    words = text.split()
    characters = text.decode("utf-8", "replace")
    spaces = len(text) - len(text.translate(None, ASCII_SPACE))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    n_repeated = repeated_window_words(words)
    seen: set[bytes] = set()
    kept, lost, n_repeated_lines = [], 0, 0
    for line in text.split(b"\n"):
        repeated = False
        if line.split(None, 1):
            repeated = line in seen
            seen.add(line)
            n_repeated_lines += repeated
        if repeated or line_fails(line, rules):
            lost += len(line)
        else:
            kept.append(line)
    failed = len(words) < rules.min_words or n_repeated > rules.max_repeated_words * len(words)
    return (
        len(words), len(characters) - spaces, n_symbols, n_repeated_lines, n_repeated, failed,
        not failed and lost <= rules.max_lost_text * len(text), b"\n".join(kept).decode("utf-8", "replace"),
    )


CLEANED = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, clean_text string"
)


def clean_documents(docs: DataFrame, rules: LineRules = LineRules(), text: str = "text") -> DataFrame:
    """Add the counts, `base_failed`, `kept` and `clean_text` to every document.

    A document fails the base rules with too few words or with too many words
    inside repeated three-word windows. Otherwise each line is judged alone: a
    repeat of an earlier line, navigation, symbol noise, shouting, a bare
    fragment or boilerplate is removed, and the document is kept if it loses at most
    `max_lost_text` of its bytes. Null and empty texts have no words and are
    rejected. Columns named like the added ones are replaced.
    """
    return with_fields(docs, text_udf(CLEANED, lambda value: clean_text(value, rules))(text))

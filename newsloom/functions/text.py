"""Title cleaning as regular-expression column expressions.

The cleaning rules come from the corpus preparation script this library
rebuilds: it deletes (never replaces) ASCII white space and a fixed set of
ASCII and Chinese marks, so neighbouring characters join before segmentation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks deleted by the corpus cleaner, besides ASCII white space (U+0009-U+000D and space).
ASCII_MARKS = "+.!/_,$%^*(\"'~@#&"
CHINESE_MARKS = "—！：，。？、￥…（）《》“”"
# The helper variant of the cleaner keeps the book-title and quotation marks.
HELPER_KEEPS = "《》“”"


def _class_body(chars: str) -> str:
    # A backslash before any non-alphanumeric character is a literal in Java
    # and RE2 classes, which keeps ^ $ ( etc. inert.
    return "".join("\\" + c if c.isascii() else c for c in chars)


ASCII_WHITESPACE_CLASS = "\\x09-\\x0D\\x20"
CORPUS_PUNCT_PATTERN = "[" + ASCII_WHITESPACE_CLASS + _class_body(ASCII_MARKS + CHINESE_MARKS) + "]"
HELPER_PUNCT_PATTERN = "[" + ASCII_WHITESPACE_CLASS + _class_body(
    ASCII_MARKS + "".join(c for c in CHINESE_MARKS if c not in HELPER_KEEPS)) + "]"
# Printable ASCII plus ASCII white space: letters, digits, punctuation, space, tab .. CR.
ASCII_PATTERN = "[\\x09-\\x0D\\x20-\\x7E]"
# What the corpus job deletes before segmenting: all of the above at once.
CLEAN_TITLE_PATTERN = "[\\x09-\\x0D\\x20-\\x7E" + _class_body(CHINESE_MARKS) + "]"
# Tokens of a segmented title are separated by ASCII white space.
ASCII_SPACE_RUN = "[\\x09-\\x0D\\x20]+"


def strip_punctuation(col: Column, variant: str = "corpus") -> Column:
    """Delete ASCII white space and the fixed marks.

    ``variant='corpus'`` deletes the whole set; ``'helper'`` keeps 《 》 “ ”.
    """
    if variant == "corpus":
        pattern = CORPUS_PUNCT_PATTERN
    elif variant == "helper":
        pattern = HELPER_PUNCT_PATTERN
    else:
        raise ValueError(f"unknown variant {variant!r}")
    return F.regexp_replace(col, F.lit(pattern), F.lit(""))


def strip_ascii(col: Column) -> Column:
    """Delete every printable ASCII character and ASCII white space."""
    return F.regexp_replace(col, F.lit(ASCII_PATTERN), F.lit(""))


def clean_title(col: Column) -> Column:
    """The corpus cleaner: punctuation and then all ASCII removed in one pass."""
    return F.regexp_replace(col, F.lit(CLEAN_TITLE_PATTERN), F.lit(""))


def title_tokens(col: Column) -> Column:
    """Lower-cased tokens split on ASCII white space, empty ones dropped.

    NULL gives an empty array, the same as ``''``.
    """
    parts = F.split(F.lower(F.coalesce(col, F.lit(""))), ASCII_SPACE_RUN)
    return F.filter(parts, lambda t: F.length(t) > 0)

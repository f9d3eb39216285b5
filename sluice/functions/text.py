"""Text helpers that keep Python's notion of white space and missing-value tokens."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters for which Python's str.isspace() is true, as a Java regex class body.
# Java's own \s (even with (?U)) leaves out U+001C..U+001F, so the class is spelled out.
PY_WHITESPACE = (r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\x{1680}\x{2000}-\x{200A}"
                 r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")

# Text read as missing by the sales and order jobs: empty and the usual placeholders.
MISSING_TOKENS = ("", "NA", "N/A", "null")

# The churn study also reads a single blank as missing.
MISSING_TOKENS_WITH_BLANK = ("", " ", "NA", "N/A", "null")

# Address check: no '@' or white space, '@', the same, '.', the same, and nothing after.
EMAIL_PATTERN = (rf"\A[^@{PY_WHITESPACE}]+@[^@{PY_WHITESPACE}]+"
                 rf"\.[^@{PY_WHITESPACE}]+\z")


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col, rf"\A[{PY_WHITESPACE}]+|[{PY_WHITESPACE}]+\z", "")


def null_tokens(col: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL when the text is null or exactly one of ``tokens``; otherwise unchanged."""
    return F.when(~col.isin(*tokens), col)


def is_missing(col: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when the text is null or exactly one of ``tokens``."""
    return col.isNull() | col.isin(*tokens)

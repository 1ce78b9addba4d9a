"""Text cleaning expressions (JVM-side; usable on batches and streams)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 31 ASCII punctuation marks that cleaning deletes: all but the backtick.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_{|}~"
# Every character above U+007F.
NON_ASCII = r"[^\x00-\x7F]"


def split_on_spaces(c: Column) -> Column:
    """Split on the space character only, keeping empty tokens (also trailing ones)."""
    return F.split(c, " ", -1)


def drop_words(c: Column, words: list[str]) -> Column:
    """``c`` without the tokens whose lowercase is in ``words`` (already lowercased).

    Tokens are split on single spaces; empty and repeated tokens stay and the
    survivors are rejoined with single spaces. Null stays null.
    """
    if not words:
        return F.array_join(split_on_spaces(c), " ")
    # Spark turns an IN list longer than ten values into a hash-set lookup (INSET), even inside the lambda.
    kept = F.filter(split_on_spaces(c), lambda t: ~F.lower(t).isin(list(words)))
    return F.array_join(kept, " ")


def strip_punctuation(c: Column) -> Column:
    return F.translate(c, PUNCTUATION, "")


def strip_non_ascii(c: Column) -> Column:
    return F.regexp_replace(c, NON_ASCII, "")


def strip_doubled_quotes(c: Column) -> Column:
    """Delete each pair of adjacent double quotes, left to right without overlap."""
    return F.replace(c, F.lit('""'), F.lit(""))


def lowercase(c: Column) -> Column:
    return F.lower(c)


def clean(c: Column) -> Column:
    """Punctuation (but the backtick) and non-ASCII characters deleted, then lowercased."""
    return lowercase(strip_doubled_quotes(strip_non_ascii(strip_punctuation(c))))


def null_to_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))

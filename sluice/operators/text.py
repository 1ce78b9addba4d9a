"""Stop-word removal and character cleaning of a text column.

Stop words go first, so "The" is dropped while "the," survives and becomes
"the" after cleaning. Only the space character separates tokens here; tabs
and newlines stay inside tokens. Nothing trims or collapses spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import text as T
from sluice.sources import stopwords as SW


def remove_stopwords(df: DataFrame, col: str, words: DataFrame) -> DataFrame:
    """``df`` with stop words dropped from ``col`` (case-insensitive), in one projection that also suits streams."""
    return df.withColumn(col, T.drop_words(F.col(col), SW.lookup_words(words)))


def text_clean(df: DataFrame, words: DataFrame, text_col: str = "content", keep=("post_id", "sentiment"),
               output_col: str = "cleaned_content") -> DataFrame:
    """Kept columns, ``text_col`` without stop words, and the cleaned, lowercased ``output_col``."""
    no_stop = remove_stopwords(df.select(*keep, text_col), text_col, words)
    return no_stop.select(*keep, text_col, T.clean(F.col(text_col)).alias(output_col))

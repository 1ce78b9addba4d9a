"""Stop-word lists: one word per row (``word``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def lookup_table(words: DataFrame, col: str = "word") -> DataFrame:
    """Distinct lowercased words; null and empty entries skipped, nothing trimmed."""
    w = F.lower(F.col(col))
    return words.select(w.alias("word")).where(F.col("word").isNotNull() & (F.col("word") != "")).distinct()


def read_text_list(spark: SparkSession, path: str) -> DataFrame:
    """A plain text word list, one word per line, whole lines kept."""
    return spark.read.text(path).select(F.col("value").alias("word"))


def lookup_words(words: DataFrame) -> list[str]:
    """The lookup words in order. A stop-word list is a fixed table that does not grow with the data."""
    return sorted(r["word"] for r in lookup_table(words).collect())

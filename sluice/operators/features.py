"""Label indexing and hashed TF-IDF with Spark ML.

* labels are numbered 0.0, 1.0, ... by falling frequency, ties alphabetical
  (``StringIndexer``, ``frequencyDesc``); a null label is first made "";
* text is lowercased and split at each white-space character (``Tokenizer``);
* tokens are hashed into ``width`` buckets with MurmurHash3 (seed 42) over
  their UTF-8 bytes (``HashingTF``);
* ``idf = ln((N + 1) / (df + 1))`` per bucket and weights are count x idf (``IDF``).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, StringIndexer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import null_to_empty
from sluice.functions.vectors import sparse_entries

DEFAULT_WIDTH = 20


def fill_text(df: DataFrame, text_col: str, label_col: str | None) -> DataFrame:
    cols = {text_col: null_to_empty(F.col(text_col))}
    if label_col:
        cols[label_col] = null_to_empty(F.col(label_col))
    return df.withColumns(cols)


def label_indexer(label_col: str) -> StringIndexer:
    return StringIndexer(inputCol=label_col, outputCol=f"{label_col}_label", stringOrderType="frequencyDesc")


def tfidf_stages(text_col: str, width: int) -> list:
    return [
        Tokenizer(inputCol=text_col, outputCol="words"),
        HashingTF(inputCol="words", outputCol="raw_vector", numFeatures=width),
        IDF(inputCol="raw_vector", outputCol="tfidf_vector"),
    ]


def featurize(df: DataFrame, text_col: str, label_col: str, width: int = DEFAULT_WIDTH) -> tuple[DataFrame, PipelineModel]:
    """Nulls filled, then ``<label>_label``, ``words``, ``raw_features`` and ``features`` added.

    Returns the transformed rows and the fitted pipeline (label index and IDF) for reuse.
    """
    filled = fill_text(df, text_col, label_col)
    model = Pipeline(stages=[label_indexer(label_col), *tfidf_stages(text_col, width)]).fit(filled)
    out = model.transform(filled)
    out = out.withColumn("raw_features", vector_to_array("raw_vector")).withColumn("features", vector_to_array("tfidf_vector"))
    return out.drop("raw_vector", "tfidf_vector"), model


def hashed_counts(df: DataFrame, text_col: str, width: int) -> DataFrame:
    """Adds ``words`` and the sparse count vector ``raw_vector``."""
    filled = fill_text(df, text_col, None)
    words = Tokenizer(inputCol=text_col, outputCol="words").transform(filled)
    return HashingTF(inputCol="words", outputCol="raw_vector", numFeatures=width).transform(words)


def bucket_counts(df: DataFrame, text_col: str, width: int, keep) -> DataFrame:
    """One row per (row, bucket) holding at least one token: ``*keep, _row, bucket, tf``.

    ``_row`` tells repeated input rows apart.
    """
    counted = hashed_counts(df.withColumn("_row", F.monotonically_increasing_id()), text_col, width)
    entries = counted.select(*keep, "_row", F.explode(sparse_entries(F.col("raw_vector"))).alias("e"))
    return entries.select(*keep, "_row", F.col("e.index").alias("bucket"), F.col("e.value").alias("tf"))


def document_frequency(entries: DataFrame, width: int, spark) -> DataFrame:
    """``bucket, doc_freq`` for every bucket 0..width-1 (zero when unused)."""
    df = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    buckets = spark.range(width).select(F.col("id").cast("int").alias("bucket"))
    return buckets.join(df, "bucket", "left").select("bucket", F.coalesce("doc_freq", F.lit(0)).cast("bigint").alias("doc_freq"))


def idf_column(doc_freq, n_docs: int):
    return F.log((F.lit(n_docs) + 1.0) / (doc_freq + 1.0))

"""Text preparation jobs over labelled posts (``post_id, content, sentiment``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import text as T
from sluice.operators import features as FX
from sluice.operators import text as TX
from sluice.sources import stopwords as SW
from sluice.sources.tables import read_table

TFIDF_WIDE = 262_144


def read_posts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "posts")


def read_stopwords(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "stop_words")


def _column_job(spark: SparkSession, tables: str, fn) -> DataFrame:
    return read_posts(spark, tables).select("post_id", fn(F.col("content")).alias("content"))


def strip_punctuation(spark: SparkSession, tables: str) -> DataFrame:
    """Post text without the 31 ASCII punctuation marks other than the backtick."""
    return _column_job(spark, tables, T.strip_punctuation)


def strip_non_ascii(spark: SparkSession, tables: str) -> DataFrame:
    """Post text without characters above U+007F."""
    return _column_job(spark, tables, T.strip_non_ascii)


def strip_doubled_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Post text without pairs of adjacent double quotes."""
    return _column_job(spark, tables, T.strip_doubled_quotes)


def lowercase(spark: SparkSession, tables: str) -> DataFrame:
    """Lowercased post text."""
    return _column_job(spark, tables, T.lowercase)


def null_to_empty(spark: SparkSession, tables: str) -> DataFrame:
    """Null text and labels as empty strings."""
    posts = read_posts(spark, tables)
    return posts.select(
        "post_id", T.null_to_empty(F.col("content")).alias("content"), T.null_to_empty(F.col("sentiment")).alias("sentiment")
    )


def stopword_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The stop-word list as a lookup table of distinct lowercased words."""
    return SW.lookup_table(read_stopwords(spark, tables))


def remove_stopwords(spark: SparkSession, tables: str) -> DataFrame:
    """Post text without stop words (case-insensitive, split on single spaces)."""
    posts = read_posts(spark, tables).select("post_id", "content")
    return TX.remove_stopwords(posts, "content", read_stopwords(spark, tables))


def text_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Posts with stop words removed and the cleaned, lowercased text."""
    return TX.text_clean(read_posts(spark, tables), read_stopwords(spark, tables))


def text_featurize_with_model(spark: SparkSession, tables: str, width: int = FX.DEFAULT_WIDTH):
    """Label index and hashed TF-IDF of the posts, with the fitted pipeline."""
    posts = read_posts(spark, tables)
    out, model = FX.featurize(posts, "content", "sentiment", width)
    return out.select("post_id", "content", "sentiment", "sentiment_label", "words", "raw_features", "features"), model


def text_featurize(spark: SparkSession, tables: str) -> DataFrame:
    return text_featurize_with_model(spark, tables)[0]


def clean_text_features(spark: SparkSession, tables: str, width: int = FX.DEFAULT_WIDTH) -> DataFrame:
    """Cleaned post text, then label index and TF-IDF on the cleaned text."""
    cleaned = TX.text_clean(read_posts(spark, tables), read_stopwords(spark, tables))
    out, _ = FX.featurize(cleaned, "cleaned_content", "sentiment", width)
    return out.select("post_id", "sentiment", "sentiment_label", "words", "raw_features", "features")


def tokenize(spark: SparkSession, tables: str) -> DataFrame:
    """Lowercase tokens split at each white-space character."""
    from pyspark.ml.feature import Tokenizer

    posts = FX.fill_text(read_posts(spark, tables), "content", None)
    return Tokenizer(inputCol="content", outputCol="words").transform(posts).select("post_id", "words")


def hashing_tf(spark: SparkSession, tables: str, width: int = FX.DEFAULT_WIDTH) -> DataFrame:
    """Token counts per hash bucket, as an array of ``width`` counts."""
    from pyspark.ml.functions import vector_to_array

    counted = FX.hashed_counts(read_posts(spark, tables), "content", width)
    return counted.select("post_id", vector_to_array("raw_vector").alias("raw_features"))


def idf_fit(spark: SparkSession, tables: str, width: int = FX.DEFAULT_WIDTH) -> DataFrame:
    """Document frequency and inverse document frequency of every hash bucket."""
    posts = read_posts(spark, tables)
    n_docs = posts.count()
    entries = FX.bucket_counts(posts, "content", width, ["post_id"])
    df = FX.document_frequency(entries, width, spark)
    return df.select("bucket", "doc_freq", FX.idf_column(F.col("doc_freq"), n_docs).alias("idf"))


def idf_weight(spark: SparkSession, tables: str, width: int = FX.DEFAULT_WIDTH) -> DataFrame:
    """Bucket counts weighted by inverse document frequency (fitted with Spark ML IDF)."""
    from pyspark.ml.feature import IDF
    from pyspark.ml.functions import vector_to_array

    counted = FX.hashed_counts(read_posts(spark, tables), "content", width)
    model = IDF(inputCol="raw_vector", outputCol="tfidf_vector").fit(counted)
    return model.transform(counted).select("post_id", vector_to_array("tfidf_vector").alias("features"))


def label_index(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct sentiment (null as "") with its index by falling frequency, ties alphabetical."""
    posts = FX.fill_text(read_posts(spark, tables), "content", "sentiment")
    model = FX.label_indexer("sentiment").fit(posts)
    return model.transform(posts.select("sentiment").distinct()).select("sentiment", "sentiment_label")


def label_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Posts per sentiment label index."""
    posts = FX.fill_text(read_posts(spark, tables), "content", "sentiment")
    model = FX.label_indexer("sentiment").fit(posts)
    return model.transform(posts).groupBy("sentiment_label").agg(F.count(F.lit(1)).alias("count"))


def tfidf_wide(spark: SparkSession, tables: str, width: int = TFIDF_WIDE) -> DataFrame:
    """Sparse TF-IDF: one row per post row and bucket holding at least one of its tokens.

    Document frequencies are counted per bucket with a distributed aggregate;
    the frequency table has at most ``width`` rows, which bounds the broadcast
    used to join it back.
    """
    posts = read_posts(spark, tables)
    n_docs = posts.count()
    entries = FX.bucket_counts(posts, "content", width, ["post_id"])
    df = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    idf = df.select("bucket", FX.idf_column(F.col("doc_freq"), n_docs).alias("idf"))
    joined = entries.join(F.broadcast(idf), "bucket")
    return joined.select("post_id", "bucket", "tf", (F.col("tf") * F.col("idf")).alias("weight"))

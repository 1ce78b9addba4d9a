"""From raw documents to packed training sequences.

Toxic documents go, then low-quality ones, then all but one of each group of near copies; the rest is packed into
sequences of 1024 tokens. Each stage is written as Parquet and read again, so that a lost executor costs at most the
stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import ngram_join, packing, quality, toxicity
from sluice.llm.jobs import END_ID, SEQUENCE_TOKENS, tokenizer
from sluice.sources.tables import read_table
from sluice.workspace import run_folder

#: Python workers outlive a stage, and so does what they remember of earlier ones.
CACHE_UNITS = 250_000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below the threshold; the model is fitted on all labels."""
    model = toxicity.fit(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.score(model, "text") < toxicity.THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return docs.where(quality.measures("text")["kept"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group linked by near copies.

    Rows are told apart by a stored number, as ids may be null or repeated. Null ids come after all others.
    """
    folder = run_folder(spark, label="copies")
    # All columns of a document stay in one, so that none has the name of the number.
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")
    groups = ngram_join.join(rows.select("row", "doc.text"), folder, key="row").select("row", "class_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = rows.select("row", "doc.doc_id").join(groups, "row").groupBy("class_id").agg(F.min_by("row", order).alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its token ids and its place in a sequence."""
    folder = run_folder(spark, label="packing")
    pieces = packing.cut(docs, tokenizer("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS, cache_units=CACHE_UNITS)
    pieces.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    places = packing.pack(pieces.drop("ids"), folder, SEQUENCE_TOKENS)
    return places.join(pieces.select("_row", "ids"), "_row").drop("_row").withColumnRenamed("key", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table ``documents``; returns the packed pieces."""
    folder = run_folder(spark, label="pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage={i}")
        docs = spark.read.parquet(f"{folder}/stage={i}")
    return docs

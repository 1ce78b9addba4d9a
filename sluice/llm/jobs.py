"""The operators of this package over whole tables, as functions of ``(spark, tables_dir)``.

Each returns one row per document or page with measures and digests of what its operator made. Tokenizer
files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import archive, bpe, fingerprints, html_text, license_scan, ngram_join, packing, quality, sharding, target_sampling, token_files, toxicity, whitening
from sluice.sources.tables import read_table
from sluice.workspace import run_folder

END_ID = 2
SEQUENCE_TOKENS = 1024
SHARDS = 24
ARCHIVE_DATE = "2024-09-30T00:00:00Z"
#: Entries of vectors are counted in steps of 1 / 64 from a common start, so that sums of them are exact.
VECTOR_STEPS, VECTOR_START = 64, 1_000_000
COMPONENTS = 16
SAMPLE_WORDS, SAMPLE_PERCENT, SAMPLE_SEED = 20, 25, 7


def tokenizer(name: str) -> str:
    """Path of a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the text decoded from them, as digests."""
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    documents = read_table(spark, tables_dir, "documents")
    encoded = documents.select("doc_id", bpe.encode(spark, "text", ranks).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(spark, "ids", ranks), 256).alias("decoded_sha256"),
    )


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files and return what the files hold for each."""
    folder = run_folder(spark, label="tokens")
    token_files.write(read_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), END_ID, folder)
    return token_files.read(spark, folder).select(
        F.col("key").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; one row per piece."""
    folder = run_folder(spark, label="packing")
    pieces = packing.cut(read_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS)
    pieces.select(F.col("key").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).write.parquet(f"{folder}/pieces")
    return packing.pack(spark.read.parquet(f"{folder}/pieces"), folder, SEQUENCE_TOKENS)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 24 shards of equal counts that keep copies of a text together."""
    folder = run_folder(spark, label="shards")
    text = F.coalesce("text", F.lit(""))
    # Rows are told apart by a stored number, as ids may be null or repeated.
    documents = read_table(spark, tables_dir, "documents").select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.sha2(text, 256).alias("hub"),
    )
    documents.write.parquet(f"{folder}/documents")
    documents = spark.read.parquet(f"{folder}/documents")
    placed = sharding.balanced_shards(documents, documents.select("row", "hub"), SHARDS, folder, key="row")
    return documents.join(placed, "row").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and return what the archive's records say of each."""
    folder = run_folder(spark, label="archive")
    archive.write(read_table(spark, tables_dir, "pages"), folder, ARCHIVE_DATE)
    return archive.read(spark, folder).select(
        F.col("key").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def measure_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    documents = read_table(spark, tables_dir, "documents")
    return documents.select("doc_id", quality.measures("text").alias("m")).select("doc_id", "m.*")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", html_text.extract("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last quarter comes from the next document.

    Documents without an id come before all others, and those with equal ids follow each other in a fixed order.
    """
    place = F.coalesce("doc_id", F.lit(-(2**63))).alias("place")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", place, F.coalesce("text", F.lit("")).alias("text"))
    table = fingerprints.lexicon(documents)
    rows = fingerprints.with_next(fingerprints.with_signatures(documents, table, "text", "own"), ["text", "own"], documents.select("place"), "place")
    n_chars = F.char_length("text")
    quarter = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n_chars - quarter), F.substr("next_text", F.lit(1), quarter))
    rows = rows.select("doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "own", "next_own")
    rows = fingerprints.with_signatures(rows, table, "edited", "edited_own")
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text("own").alias("fingerprint"),
        fingerprints.as_text("edited_own").alias("edited_fingerprint"),
        fingerprints.likeness("own", "edited_own").alias("near_edited"),
        fingerprints.likeness("own", "next_own").alias("near_next"),
    )


def join_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link all documents that share four fifths of their five-word n-grams: ``doc_id, class_id, copy_of, n_links``.

    Rows are told apart by a stored number, as ids may be null or repeated; ``class_id`` and ``copy_of`` are such numbers.
    """
    folder = run_folder(spark, label="join")
    read_table(spark, tables_dir, "documents").select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").write.parquet(f"{folder}/documents")
    documents = spark.read.parquet(f"{folder}/documents")
    return documents.select("row", "doc_id").join(ngram_join.join(documents, folder, key="row"), "row").drop("row")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that a third of the documents has no part in."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_table(spark, tables_dir, "documents")
    model = toxicity.fit(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened embeddings, one row per embedding and component.

    Embeddings that are null, hold null or non-finite entries or have another length than most are left out. Equal
    embeddings count once in the fit, and each of them has its rows. An empty table gives none.
    """
    usable = whitening.usable(read_table(spark, tables_dir, "embeddings"), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * VECTOR_STEPS) + VECTOR_START)
    vectors = usable.select("vec_id", steps.alias("steps"))
    model = whitening.fit(vectors, "steps", run_folder(spark, label="whitening"), COMPONENTS)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return whitening.apply(vectors, "steps", model, "vec_id").select(
        "vec_id",
        "component",
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document. Documents without words have no places and no labels."""
    found = license_scan.scan(read_table(spark, tables_dir, "documents"), run_folder(spark, label="licenses"))
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    share = F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        joined(F.col("phrases")).alias("base_labels"),
        joined(F.concat("phrases", F.transform("spans", lambda s: s["label"]))).alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(share).alias("score"),
    )


def sample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank in a sample drawn by it.

    Documents without words weigh 0; those with fewer than 20 are not drawn. Copies of a row are drawn each on its own.
    """
    folder = run_folder(spark, label="sample")
    documents = read_table(spark, tables_dir, "documents")
    counts = [target_sampling.bucket_counts(table, "text", 2, 10_000) for table in (documents, read_table(spark, tables_dir, "benchmark"))]
    weighed = target_sampling.weigh(documents, target_sampling.gains(*counts), 2)
    weighed.withColumn("score", F.col("weight") + target_sampling.noise(F.col("doc_id"), SAMPLE_SEED)).write.parquet(f"{folder}/scores")
    drawn = target_sampling.draw(spark.read.parquet(f"{folder}/scores"), F.col("n_words") >= SAMPLE_WORDS, SAMPLE_PERCENT, folder)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")

"""A content-addressed web archive: payloads stored once, record headers kept as they are.

The archive is a folder with two tables. ``payloads`` holds every distinct payload once, under its SHA-256.
``headers`` holds the exact header lines of each WARC record and the digest of its payload. Joining them gives
back the original records byte by byte; each payload read is hashed again and must match its digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Smaller payloads are never referred to.
LEAST_REVISIT_BYTES = 100
#: Records that one task at most joins with the same payload.
PART_RECORDS = 10_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write(pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write one record per page under ``folder``.

    Of pages with equal payloads of ``LEAST_REVISIT_BYTES`` or more, the one with the smallest key becomes a
    ``response`` and the others ``revisit`` it; smaller ones are all responses. A null payload is empty. White
    space and control characters in an address are percent-encoded; a null address is ``about:blank``. ``date`` is the
    records' WARC-Date. Keys are integers. A page without one revisits the smallest key of its payload, and is a response if
    there is none; so are all pages that share that key. Other columns are not read.
    """
    spark = pages.sparkSession
    body = F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8")
    rows = pages.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(url), F.lit("about:blank")).alias("url"), body.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Copies collapse before the shuffle, whatever the number of copies of one payload.
    parts = F.ceil(F.count("*") / PART_RECORDS).alias("parts")
    rows.groupBy("digest").agg(F.min("key").alias("first"), parts, F.any_value("payload").alias("payload")).write.parquet(f"{folder}/payloads")
    firsts = spark.read.parquet(f"{folder}/payloads").select("digest", "first", "parts")

    size = F.octet_length("payload")
    light = rows.select("key", "url", "digest", size.alias("size")).join(firsts, "digest", "left")
    revisit = (F.col("size") >= LEAST_REVISIT_BYTES) & ~F.col("key").eqNullSafe(F.col("first"))
    address = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    lines = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "first", F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("size"))),
        F.lit("\r\n"),
    )
    part = F.pmod(F.xxhash64("key", "url"), "parts").alias("part")
    light.select("key", "digest", part, F.encode(lines, "UTF-8").alias("header")).write.parquet(f"{folder}/headers")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its parsed header fields and its verified payload: revisits get the one they refer to.

    A payload with very many records is repeated for each part of them, so that no task gets them all.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    digest = F.sha2("payload", 256)
    checked = F.when(digest == F.col("digest"), F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary"))
    payloads = payloads.select("digest", checked.alias("payload"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    rows = spark.read.parquet(f"{folder}/headers").join(payloads, ["digest", "part"])
    head = F.decode("header", "UTF-8")
    return rows.select(
        F.nullif(F.regexp_extract(head, r"\r\nWARC-Record-ID: <urn:page:(-?\d+)>", 1), F.lit("")).cast("long").alias("key"),
        F.regexp_extract(head, r"\r\nWARC-Type: (\w+)", 1).alias("record_type"),
        F.regexp_extract(head, r"\r\nWARC-Target-URI: ([^\r]*)", 1).alias("url"),
        F.nullif(F.regexp_extract(head, r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>", 1), F.lit("")).cast("long").alias("refers_to"),
        F.regexp_extract(head, r"\r\nWARC-Payload-Digest: sha256:(\w+)", 1).alias("digest"),
        "header",
        "payload",
    )


def records(spark: SparkSession, folder: str) -> DataFrame:
    """The records as WARC files hold them: ``key`` and ``record`` (binary), ready to be joined end to end."""
    rows = read(spark, folder)
    block = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return rows.select("key", F.concat("header", block, F.lit(b"\r\n\r\n")).alias("record"))

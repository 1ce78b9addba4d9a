"""Drawing documents that resemble a target, by importance resampling over hashed n-grams.

A table of 256 bytes lower-cases A-Z and blanks all other ASCII characters but digits, so that a plain split of the
UTF-8 bytes gives the words. The CRC-32 of a word seeds that of the n-gram that it starts. N-grams are counted in
buckets by their CRC; a bucket's gain is its log likelihood ratio between the target and the documents. A document's
weight is its mean gain, and random noise added to the weights turns a top-k choice into a weighted draw without
replacement.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Digits and letters stand for themselves, in lower case, as do the bytes of all other characters; the rest is blank.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Gains, weights and noise are whole thousandths of a nat.
UNITS = 1000


def buckets_of(text: str | None, longest: int, buckets: int) -> tuple[int, list[int]]:
    """The number of words, and the bucket of each run of 1 to ``longest`` consecutive words, repeats included."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    seeds = list(map(crc32, words))
    found = [seed % buckets for seed in seeds]
    spaced = [b" " + word for word in words]
    for n in range(1, longest):
        seeds = list(map(crc32, spaced[n:], seeds))
        found += [seed % buckets for seed in seeds]
    return len(words), found


def bucket_counts(texts: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall in each bucket. Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for one in batch.column(0).to_pylist():
                counts.update(buckets_of(one, longest, buckets)[1])
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int32()), pa.array(list(counts.values()), pa.int64())], ["bucket", "count"])

    total = np.zeros(buckets, np.int64)
    for row in texts.select(text).mapInArrow(count, "bucket int, count long").groupBy("bucket").agg(F.sum("count").alias("count")).collect():
        total[row["bucket"]] = row["count"]
    return total


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log likelihood ratio of the target to the documents, with one more n-gram in every bucket."""
    size = len(documents)
    ratio = (target + 1.0) * (documents.sum() + size) / ((documents + 1.0) * (target.sum() + size))
    return np.floor(UNITS * np.log(ratio)).astype(np.int64)


def weigh(documents: DataFrame, gain: np.ndarray, longest: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_words, n_features, weight``: the mean gain of each document's n-grams, rounded down; 0 without any."""
    kind = documents.schema[key].dataType.simpleString()

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, 3), np.int64)
            for i, one in enumerate(batch.column(1).to_pylist()):
                n_words, found = buckets_of(one, longest, len(gain))
                rows[i] = n_words, len(found), int(gain[found].sum()) // len(found) if found else 0
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T.copy())], ["key", "n_words", "n_features", "weight"])

    schema = f"key {kind}, n_words long, n_features long, weight long"
    return documents.select(key, text).mapInArrow(weights, schema).withColumnRenamed("key", key)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise that the key and ``seed`` decide, rounded down. All null keys share one value."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substr(digest, F.lit(1), F.lit(8)), 16, 10).cast("long") + 0.5) / float(2**32)
    return F.floor(-UNITS * F.log(-F.log(share)))


def draw(scored: DataFrame, eligible: Column, percent: int, folder: str, key: str = "doc_id", score: str = "score") -> DataFrame:
    """Add ``rank``: 1, 2, 3... for the ``percent`` of eligible rows with the highest scores, null for all others.

    Equal scores go to smaller keys, null keys last; rows equal in both keep an arbitrary order. Ranks are counted in
    ranges of scores, each in its own task, and shifted by the sizes of the ranges before. ``scored`` is read several
    times, so it should be a stored table. Steps are written under ``folder``, shared by all executors.
    """
    spark = scored.sparkSession
    order = [F.col(score).desc(), F.col(key).asc_nulls_last()]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = scored.withColumn("_in", F.coalesce(eligible, F.lit(False)))
    # A hash parts rows that are equal in score and key.
    dealt = rows.where("_in").withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(ranges, *order, "_tie")
    dealt.withColumn("_range", F.spark_partition_id()).write.parquet(f"{folder}/ranges")
    dealt = spark.read.parquet(f"{folder}/ranges")
    sizes = dealt.groupBy("_range").count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = F.floor(F.sum("count").over(Window.partitionBy()) * percent / 100)
    sizes = sizes.select("_range", before.alias("_before"), drawn.alias("_drawn"))  # one row per range
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order, "_tie")) + F.col("_before")
    ranked = dealt.join(F.broadcast(sizes), "_range").withColumn("rank", place.cast("long"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= F.col("_drawn"), F.col("rank")))
    columns = scored.columns
    return ranked.select(*columns, "rank").unionByName(rows.where("not _in").select(*columns, F.lit(None).cast("long").alias("rank")))

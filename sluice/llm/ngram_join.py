"""Similarity join of texts by the Jaccard index of their word n-grams, by chosen paths.

A run splits all sets again and again: each set goes to the bucket of one of its n-grams, sampled so that two sets
pick the same one with a probability equal to their similarity. Splitting stops when a bucket is small, and runs
are repeated until a pair at the threshold has met with the target probability. Sets that met in any run form
clusters, and the sets of a cluster are compared exactly, all with all. Texts with the same n-grams are joined as
one, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import components

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
#: Unrelated texts with a passage in common rarely meet twice in a row, so every set is split at least twice.
LEAST_SPLITS, MOST_SPLITS = 2, 4
SMALL_BUCKET = 50
#: Sets of a larger cluster are compared in tiles, each pair of blocks in a task of its own.
BLOCK_SETS = 1000
GROUP_ROWS = 2000

_RANDOM = np.random.default_rng(5)
_BYTES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = int(_RANDOM.integers(2**62)) * 2 + 1
_MIX = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS = 4096


def runs(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Runs until a pair of this similarity has met with probability ``recall``, even when split most often."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**MOST_SPLITS))


class Shingler:
    """Sorted distinct 64-bit hashes of a text's word n-grams.

    Words are lower-case and split at white space. A text with fewer words than ``WORDS`` has all of them as its
    only n-gram; one without words has none. N-grams are hashed as stretches of one rolling hash.
    """

    def __init__(self) -> None:
        self._powers = self._inverses = np.ones(1, np.uint64)

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        data = np.frombuffer((" ".join(words) + " ").encode(), np.uint8)
        if len(self._powers) <= len(data):
            size = 2 * len(data) + 1
            factors = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
            for f in factors:
                f[0] = 1
            self._powers, self._inverses = map(np.cumprod, factors)
        ends = np.flatnonzero(data == 32) + 1
        starts = np.concatenate([[0], ends[:-1]])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * self._powers[: len(data)])])
        last = min(WORDS, len(words)) - 1
        starts, ends = starts[: len(starts) - last], ends[last:]
        return np.unique(_mixed((sums[ends] - sums[starts]) * self._inverses[starts]))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def paths(shingles: np.ndarray, n_runs: int) -> np.ndarray:
    """The bucket of a set after each split from ``LEAST_SPLITS`` on, in each run (runs x splits)."""
    at = _mixed(np.arange(1, n_runs + 1, dtype=np.uint64))
    found = []
    for _ in range(MOST_SPLITS):
        sampled = _mixed(shingles[None, :] ^ at[:, None]).argmin(axis=1)
        at = _mixed(at * _MIX + shingles[sampled])
        found.append(at)
    return np.stack(found[LEAST_SPLITS - 1 :], axis=1)


def _signatures(documents: DataFrame, key: str, text: str, n_runs: int) -> DataFrame:
    splits = MOST_SPLITS - LEAST_SPLITS + 1

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler()
        for batch in batches:
            sets, buckets, sizes = [], [], []
            for one in batch.column(1):
                shingles = shingle(one.as_py())
                sets.append(blake2b(shingles.tobytes(), digest_size=16).digest())
                buckets.append(paths(shingles, n_runs).ravel() if len(shingles) else np.empty(0, np.uint64))
                sizes.append(len(buckets[-1]))
            ends = pa.array(np.cumsum([0, *sizes]), pa.int32())
            values = pa.array(np.concatenate([np.empty(0, np.uint64), *buckets]).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary()), pa.ListArray.from_arrays(ends, values)], ["id", "set", "buckets"])

    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(sign, "id long, set binary, buckets array<long>")
    step = F.sequence(F.lit(0), F.size("buckets") - splits, F.lit(splits))
    by_run = F.when(F.size("buckets") > 0, F.transform(step, lambda i: F.slice("buckets", i + 1, splits))).otherwise(F.array())
    return rows.select("id", "set", by_run.alias("runs"))


def _meetings(sets: DataFrame, folder: str) -> DataFrame:
    """Edges from each set to the first one of each bucket where it met others."""
    spark = sets.sparkSession
    rows, edges = sets.select("id", F.explode("runs").alias("path")), None
    for split in range(MOST_SPLITS - LEAST_SPLITS + 1):
        last = split == MOST_SPLITS - LEAST_SPLITS
        rows = rows.withColumn("bucket", F.col("path")[split])
        sizes = rows.groupBy("bucket").agg(F.count("*").alias("sets"), F.min("id").alias("first")).where("sets > 1")
        rows.join(sizes, "bucket").drop("bucket").write.parquet(f"{folder}/split={split}")
        met = spark.read.parquet(f"{folder}/split={split}")
        done = met if last else met.where(F.col("sets") <= SMALL_BUCKET)
        done = done.select(F.col("id").alias("a"), F.col("first").alias("b"))
        edges = done if edges is None else edges.unionByName(done)
        rows = met.where(F.col("sets") > SMALL_BUCKET).drop("sets", "first")
    return edges


def _compare(frame: pd.DataFrame) -> pd.DataFrame:
    """Exact links within one tile: for each set its linked documents, and the first set it is connected to."""
    shingle = Shingler()
    sets = [shingle(text) for text in frame["text"]]
    sizes = np.array([len(s) for s in sets])
    n = len(sets)
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners, shared = np.repeat(np.arange(n), sizes), counts > 1
    renumbered = np.cumsum(shared) - 1
    owners, columns = owners[shared[columns]], renumbered[columns[shared[columns]]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    common = np.zeros((n, n), np.float32)
    for first in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(columns, [first, first + _COLUMNS])
        part = np.zeros((n, _COLUMNS), np.float32)
        part[owners[a:b], columns[a:b] - first] = 1
        common += part @ part.T
    links = common >= SIMILARITY * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(links, False)
    block = frame["block"].to_numpy()
    if frame["left"].iloc[0] != frame["right"].iloc[0]:  # pairs within a block belong to the block's own tile
        links &= block[:, None] != block[None, :]
    ids, copies = frame["id"].to_numpy(), frame["copies"].to_numpy()
    label = np.arange(n)
    while True:
        near = np.minimum(label, np.where(links, label[None, :], n).min(axis=1))
        near = near[near]
        if (near == label).all():
            break
        label = near
    return pd.DataFrame({"id": ids, "first": ids[label], "links": links @ copies})


def join(documents: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of texts linked by a similarity of ``SIMILARITY`` or more: ``key, class_id, copy_of, n_links``.

    ``class_id`` is the smallest key that a row is connected to by links, ``copy_of`` the smallest key with the same
    n-grams, and ``n_links`` the number of other rows it is linked to. Rows without links have their own key and 0.
    Null texts count as empty, and texts without words are copies of each other. Keys are unique integers, none null;
    other columns are not read. Steps are written under ``folder``, shared by all executors.
    """
    spark = documents.sparkSession
    _signatures(documents, key, text, runs()).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    sets = signed.groupBy("set").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("runs").alias("runs"))
    sets.write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    clusters = components(_meetings(sets, f"{folder}/meetings"), f"{folder}/clusters")
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    members = clusters.join(sizes, "component").join(sets.select("id", "copies"), "id").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    # A block meets every other block of its cluster in one tile.
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    members = members.select("id", "copies", "component", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    groups = -(-members.count() // GROUP_ROWS)

    tile = ["component", "left", "right"]
    texts = documents.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # One plan at every size: members grow with the corpus, so they are not broadcast while they are few.
    rows = members.hint("merge").join(texts, "id").withColumn("group", F.pmod(F.xxhash64(*tile), F.lit(max(1, groups))))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([_compare(part) for _, part in frame.groupby(tile)], ignore_index=True)

    rows.groupBy("group").applyInPandas(compare, "id long, first long, links long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    connected = components(links.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b")), f"{folder}/classes")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    classes = sets.select("set", "id", "copies").join(connected, "id", "left").join(counts, "id", "left")
    classes = classes.select("set", F.coalesce("component", "id").alias("class_id"), F.col("id").alias("copy_of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select(F.col("id").alias(key), "set").join(classes, "set").drop("set")

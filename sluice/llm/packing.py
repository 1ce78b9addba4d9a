"""Packing documents into sequences of a fixed number of tokens.

Rows are spread over partitions by a hash, so that each has sizes of all kinds however the table is sorted, and every
partition packs its rows by best-fit decreasing. Dual-feasible functions give a lower bound on the number of
sequences that any packing of the whole table needs. While there are more sequences than that, all that have room left
are dealt out anew, whole sequences at a time, and packed again, until this saves no more sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.tokens import PACKED, encoder, ship
from sluice.llm.units import CACHE_UNITS

#: Rows that meet in one task when sequences are exchanged.
GROUP_ROWS = 1_000_000
#: Rows that are packed together at first.
SPREAD_ROWS = 100_000
CUT_ROWS = 2000


def cut(documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int, key: str = "doc_id", text: str = "text", cache_units: int = CACHE_UNITS) -> DataFrame:
    """Token ids of every document in pieces of at most ``capacity``: ``key, piece, start, length, ids``.

    ``end_id`` closes each document; a null text has no other id. Only the first piece may be shorter than
    ``capacity`` where there are several. ``ids`` is binary (little-endian unsigned 32-bit integers). Rows with
    equal or null keys are cut like any other; other columns are not read. ``cache_units`` bounds the memory of workers
    that other steps use as well.
    """
    name = ship(documents.sparkSession, tokenizer_path)
    names = ["key", "piece", "start", "length", "ids"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, width = np.array([end_id], PACKED).tobytes(), 4 * capacity
        for batch in batches:
            rows = []
            for one, packed in zip(batch.column(0).to_pylist(), encoder(name, cache_units).packed(batch.column(1).to_pylist()), strict=True):
                packed += end
                cuts = [0, *range(len(packed) % width or width, len(packed) + 1, width)]
                rows += [(one, i, a // 4, (b - a) // 4, packed[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
                if len(rows) >= CUT_ROWS:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)

    schema = pa.schema([("key", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
    return documents.select(F.col(key).cast("long"), text).mapInArrow(pieces, "key long, piece int, start long, length long, ids binary")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and place of each item: largest first, each into the fullest bin that has room."""
    bins, places = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0  # rooms: bit r is set if a bin has room r
    order = np.argsort(-sizes, kind="stable")
    for i, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            one = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            one, room, count = count, capacity, count + 1
        bins[i], places[i] = one, capacity - room
        with_room[room - size].append(one)
        rooms |= 1 << (room - size)
    return bins, places


def least_bins(sizes: np.ndarray, capacity: int, times: np.ndarray | None = None) -> int:
    """The best bound of two families of dual-feasible functions on the number of bins.

    ``times`` says how often each size occurs, once if not given.
    """
    counts = np.bincount(sizes, times, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    best = int(-(-(counts * size).sum() // capacity))
    items, total = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(counts * size)])
    # Items over capacity - least count as whole bins, those under least count nothing.
    least = np.arange(1, capacity // 2 + 1)
    large = items[-1] - items[capacity - least + 1]
    middle = total[capacity - least + 1] - total[least]
    if len(least):
        best = max(best, int((large + -(-middle // capacity)).max()))
    # Sizes rounded down to multiples of 1 / k, where k + 1 equal items would just not fit.
    for k in range(1, min(capacity, 100)):
        parts, exact = np.divmod((k + 1) * size, capacity)
        scaled = np.where(exact == 0, k * size, parts * capacity)
        best = max(best, int(-(-(counts * scaled).sum() // (k * capacity))))
    return best


def pack(rows: DataFrame, folder: str, capacity: int, size: str = "length") -> DataFrame:
    """Add ``sequence_id`` (long, unique) and ``offset`` (long, gapless from 0 in its sequence) to every row.

    ``size`` holds whole numbers from 0 to ``capacity``; another value or null is an error. Other columns stay;
    columns named ``sequence_id``, ``offset`` or ``open`` are replaced. An empty table gives an empty one.
    Rows are spread by a hash of all their columns. Each round is written under ``folder``, shared by all executors.
    """
    spark = rows.sparkSession
    rows = rows.drop("sequence_id", "offset", "open")
    schema = T.StructType([*rows.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()), T.StructField("open", T.BooleanType())])

    def packer(step: int):
        def pack_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held = [f for f in frames if len(f)]
            if not held:
                return
            frame = pd.concat(held, ignore_index=True)
            if frame[size].isna().any() or not frame[size].between(0, capacity).all():
                raise ValueError(f"{size} must be from 0 to {capacity}")
            sizes = frame[size].to_numpy(np.int64)
            bins, places = best_fit(sizes, capacity)
            filled = np.bincount(bins, sizes)
            first = (step << 52) + (TaskContext.get().partitionId() << 32)
            yield frame.assign(sequence_id=first + bins, offset=places, open=(filled < capacity)[bins])

        return pack_partition

    def packed(dealt: DataFrame, step: int) -> tuple[DataFrame, dict[bool, int]]:
        """The rows packed anew, and the number of sequences with and without room."""
        dealt.mapInPandas(packer(step), schema).write.parquet(f"{folder}/round={step}")
        table = spark.read.schema(schema).parquet(f"{folder}/round={step}")
        return table, {r["open"]: r["n"] for r in table.groupBy("open").agg(F.countDistinct("sequence_id").alias("n")).collect()}

    parts = max(1, -(-rows.count() // SPREAD_ROWS))
    last, counts = packed(rows.repartition(parts, F.xxhash64(*rows.columns)), 0)
    histogram = last.groupBy(size).count().collect()
    least = least_bins(np.array([r[0] for r in histogram], np.int64), capacity, np.array([r[1] for r in histogram], np.int64))
    done, full, step = [], counts.get(False, 0), 0
    while full + counts.get(True, 0) > least:
        moving, step = last.where("open"), step + 1
        dealt = moving.repartition(-(-moving.count() // GROUP_ROWS), F.xxhash64("sequence_id", F.lit(step)))
        new, new_counts = packed(dealt.drop("sequence_id", "offset", "open"), step)
        if sum(new_counts.values()) >= counts[True]:
            break
        done.append(last.where("not open"))
        last, counts = new, new_counts
        full += counts.get(False, 0)
    for part in done:
        last = last.unionByName(part)
    return last.drop("open")

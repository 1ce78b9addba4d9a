"""Token files: a corpus as packed ids in document order.

A file holds the documents of one range of keys. Its ids are cut into blocks of ``BLOCK_IDS``, and each
block is coded with Simple-8b on its own, so that any block can be decoded alone. Layout, all little-endian:

- magic ``SLTOK001``;
- the blocks' words;
- for each block its first byte, and the end of the last one (int64);
- for each document its key and its number of ids (int64);
- number of blocks, ids and documents (int64).

Tasks write under names of their own and report them in a manifest, which is read instead of the folder:
files of lost or repeated tasks are never seen.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm import simple8b
from sluice.llm.tokens import PACKED, encoder, ship

MAGIC = b"SLTOK001"
BLOCK_IDS = 1 << 16
READ_DOCUMENTS = 2000
#: Stands for a null key in the files.
NO_KEY = -(2**63)


class FileWriter:
    def __init__(self, sink):
        self._sink, self._ids, self._held = sink, [], 0
        self._documents: list[tuple[int, int]] = []
        self._starts, self.n_ids = [len(MAGIC)], 0
        sink.write(MAGIC)

    def add(self, key: int, ids: np.ndarray) -> None:
        self._documents.append((key, len(ids)))
        self._ids.append(ids)
        self._held += len(ids)
        self.n_ids += len(ids)
        if self._held >= BLOCK_IDS:
            held = np.concatenate(self._ids)
            whole = len(held) - len(held) % BLOCK_IDS
            for at in range(0, whole, BLOCK_IDS):
                self._block(held[at : at + BLOCK_IDS])
            self._ids, self._held = [held[whole:]], len(held) - whole

    def _block(self, ids: np.ndarray) -> None:
        data = simple8b.pack(ids.astype(np.uint64)).astype("<u8").tobytes()
        self._sink.write(data)
        self._starts.append(self._starts[-1] + len(data))

    def close(self) -> None:
        if self._held:
            self._block(np.concatenate(self._ids))
        table = np.array(self._documents, "<i8").reshape(-1, 2)
        counts = np.array([len(self._starts) - 1, self.n_ids, len(table)], "<i8")
        self._sink.write(np.array(self._starts, "<i8").tobytes() + table.tobytes() + counts.tobytes())


def read_file(source) -> Iterator[tuple[int, np.ndarray]]:
    """Each document's key and ids, in order; ``source`` is a seekable binary file."""
    source.seek(0, 2)
    end = source.tell()
    source.seek(end - 24)
    n_blocks, _, n_documents = np.frombuffer(source.read(24), "<i8").tolist()
    source.seek(end - 24 - 16 * n_documents - 8 * (n_blocks + 1))
    starts = np.frombuffer(source.read(8 * (n_blocks + 1)), "<i8").tolist()
    table = np.frombuffer(source.read(16 * n_documents), "<i8").reshape(-1, 2).tolist()
    source.seek(0)
    if source.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token file")
    held, block = np.empty(0, np.uint64), 0
    for key, count in table:
        parts, have = [held], len(held)
        while have < count:
            parts.append(simple8b.unpack(np.frombuffer(source.read(starts[block + 1] - starts[block]), "<u8")))
            have, block = have + len(parts[-1]), block + 1
        held = np.concatenate(parts) if len(parts) > 1 else held
        yield key, held[:count].astype(PACKED)
        held = held[count:]


def write(documents: DataFrame, tokenizer_path: str, end_id: int, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every document and write token files under ``folder``, a URI that all executors share.

    ``end_id`` follows the ids of each document; a null text has no other id. Keys are integers; rows with
    a null key come first, and rows with equal keys follow each other in no fixed order. Returns the
    manifest: one row per file in key order (``file, first_key, n_documents, n_ids``), none for an empty
    table. Other columns are not read.
    """
    spark = documents.sparkSession
    name = ship(spark, tokenizer_path)

    def write_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(base)
        writer, path, first, count = None, f"part-{uuid.uuid4().hex}.tok", None, 0
        end = np.array([end_id], PACKED).tobytes()
        for batch in batches:
            keys = batch.column(0).to_pylist()
            if writer is None and keys:
                sink = filesystem.open_output_stream(f"{base}/{path}")
                writer, first = FileWriter(sink), keys[0]
            for one, packed in zip(keys, encoder(name).packed(batch.column(1).to_pylist()), strict=True):
                writer.add(one, np.frombuffer(packed + end, PACKED))
            count += len(keys)
        if writer:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"file": [path], "first_key": [first], "n_documents": [count], "n_ids": [writer.n_ids]})

    rows = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text).alias("text"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = rows.repartitionByRange(partitions, "key").sortWithinPartitions("key").mapInArrow(write_range, "file string, first_key long, n_documents long, n_ids long")
    files.write.parquet(f"{folder}/manifest")
    return manifest(spark, folder)


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("file string, first_key long, n_documents long, n_ids long").parquet(f"{folder}/manifest").orderBy("first_key")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the token files: ``key``, ``start`` (ids of all documents before it), ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with filesystem.open_input_file(f"{base}/{file}") as source:
                    rows: list[tuple[int, int, bytes]] = []
                    for key, ids in read_file(source):
                        rows.append((key, start, ids.tobytes()))
                        start += len(ids)
                        if len(rows) == READ_DOCUMENTS:
                            yield _documents(rows)
                            rows = []
                    yield _documents(rows)

    # One row per file: a running total over them is small at any size of the corpus.
    before = Window.orderBy("first_key", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest(spark, folder).select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(partitions, "file").mapInArrow(read_files, "key long, start long, ids binary")


def _documents(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    keys, starts, ids = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array([None if key == NO_KEY else key for key in keys], pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["key", "start", "ids"])

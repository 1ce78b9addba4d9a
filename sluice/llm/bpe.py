"""Byte-level BPE encoding and decoding from a file of ranks.

Each match of the split pattern is merged separately. A segment tree over its byte positions stores the
lowest pair rank of every range, leftmost first. A merge reads the root, joins the two tokens there, and
updates the leaves of the live neighbours and their ancestors, which takes logarithmic time. The trees of
many short matches are rows of the same arrays, so one step merges one pair in each of them.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sluice.llm.units import PATTERN, UnitCache

NONE = 2**62
#: Cells per array of trees, so that a group's arrays stay in the processor's cache.
ROW_CELLS = 1 << 16
#: Longer matches are rare; each is merged on its own.
LONGEST_ROW = 256


class Ranks:
    """Token bytes and mergeable pairs of a rank file (base64 token and rank per line)."""

    def __init__(self, lines: list[bytes]):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.size = max(ranks.values()) + 1
        self.tokens: list[bytes] = [b""] * self.size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.pairs = pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        self._keys = np.array(sorted(pairs), np.int64)
        self._ranks = np.array([pairs[k] for k in self._keys.tolist()], np.int64)

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, ``NONE`` where it is no token or a side is -1."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((self._keys[at] == keys) & (left >= 0) & (right >= 0), self._ranks[at], NONE)


def merge(pieces: list[bytes], ranks: Ranks) -> list[bytes]:
    """Packed 32-bit ids of each piece."""
    out: list[bytes] = [b""] * len(pieces)
    widths: dict[int, list[int]] = {}
    for i, piece in enumerate(pieces):
        if len(piece) > LONGEST_ROW:
            out[i] = np.array(_merge_one(piece, ranks), "<u4").tobytes()
        elif piece:
            widths.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
    for width, rows in widths.items():
        step = max(1, ROW_CELLS // width)
        for start in range(0, len(rows), step):
            part = rows[start : start + step]
            ids, counts = _merge_rows([pieces[i] for i in part], width, ranks)
            ends = np.cumsum(counts) * 4
            packed = ids.astype("<u4").tobytes()
            for i, end, count in zip(part, ends.tolist(), counts.tolist(), strict=True):
                out[i] = packed[end - 4 * count : end]
    return out


def _merge_one(piece: bytes, ranks: Ranks) -> list[int]:
    n, size, pairs = len(piece), ranks.size, ranks.pairs
    width = 1 << (n - 1).bit_length()
    tokens = [*ranks.bytes[np.frombuffer(piece, np.uint8)].tolist(), -1]
    after, before = list(range(1, n + 1)), list(range(-1, n))
    tree = [NONE] * (2 * width)

    def leaf(at: int) -> int:
        right = after[at]
        rank = pairs.get(tokens[at] * size + tokens[right]) if right < n else None
        return NONE if rank is None else rank * width + at

    tree[width : width + n] = map(leaf, range(n))
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] < NONE:
        rank, at = divmod(tree[1], width)
        joined = after[at]
        tokens[at], tokens[joined], after[at] = rank, -1, after[joined]
        if after[at] < n:
            before[after[at]] = at
        changed = {joined: NONE, at: leaf(at)}
        if before[at] >= 0:
            changed[before[at]] = leaf(before[at])
        for position, value in changed.items():
            node = width + position
            tree[node] = value
            while node > 1:
                node >>= 1
                value = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == value:
                    break
                tree[node] = value
    return [token for token in tokens[:n] if token >= 0]


def _merge_rows(pieces: list[bytes], width: int, ranks: Ranks) -> tuple[np.ndarray, np.ndarray]:
    n = len(pieces)
    lengths = np.array([len(p) for p in pieces])
    raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
    # One more column on the right, and reading column -1 on the left, stand for "no neighbour".
    tokens = np.full((n, width + 2), -1, np.int64)
    tokens[:, :width] = np.where(np.arange(width) < lengths[:, None], ranks.bytes[raw], -1)
    after = np.broadcast_to(np.minimum(np.arange(1, width + 3), width), (n, width + 2)).copy()
    before = np.broadcast_to(np.arange(-1, width + 1), (n, width + 2)).copy()
    # A leaf holds rank * width + position, so that the minimum is the leftmost of the lowest rank.
    tree = np.full((n, 2 * width), NONE, np.int64)
    first = ranks.of_pairs(tokens[:, :width], tokens[:, 1 : width + 1])
    tree[:, width:] = np.where(first < NONE, first * width + np.arange(width), NONE)
    level = width // 2
    while level:
        tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
        level //= 2
    live = np.flatnonzero(tree[:, 1] < NONE) if width > 1 else np.empty(0, np.int64)
    while len(live):
        best = tree[live, 1]
        at = best % width
        joined = after[live, at]
        right, left = after[live, joined], before[live, at]
        tokens[live, at] = best // width
        tokens[live, joined] = -1
        after[live, at] = right
        before[live, right] = at
        tree[live, width + joined] = NONE
        rank = ranks.of_pairs(tokens[live, at], tokens[live, right])
        tree[live, width + at] = np.where(rank < NONE, rank * width + at, NONE)
        has_left = left >= 0
        rank = ranks.of_pairs(tokens[live, left], tokens[live, at])
        left = np.where(has_left, left, at)
        tree[live, width + left] = np.where(has_left, np.where(rank < NONE, rank * width + left, NONE), tree[live, width + at])
        nodes, rows = np.concatenate([at, joined, left]) + width, np.concatenate([live] * 3)
        while nodes[0] > 1:
            nodes >>= 1
            tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
        live = live[tree[live, 1] < NONE]
    kept = tokens[:, :width] >= 0
    return tokens[:, :width][kept], kept.sum(axis=1)


class Encoder:
    def __init__(self, ranks: Ranks, pattern: str = PATTERN):
        self.ranks = ranks
        self._units = UnitCache(lambda pieces: merge([p.encode() for p in pieces], ranks), pattern=pattern)

    def encode(self, texts) -> list[bytes]:
        """Packed 32-bit ids of each text; none for null and empty texts."""
        return list(self._units.packed(texts))


@lru_cache(maxsize=2)
def _encoder(file_name: str) -> Encoder:
    with open(SparkFiles.get(file_name), "rb") as f:
        return Encoder(Ranks(f.read().splitlines()))


def _shipped(spark: SparkSession, ranks_path: str) -> str:
    """Send the rank file to every executor, also those that join later."""
    spark.sparkContext.addFile(ranks_path)
    return ranks_path.rstrip("/").rpartition("/")[2]


def encode(spark: SparkSession, text: Column | str, ranks_path: str) -> Column:
    """The ids of a text as ``array<int>``; an empty array for null and empty texts."""
    name = _shipped(spark, ranks_path)

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        packed = _encoder(name).encode(texts.to_pylist())
        ends = np.cumsum([0, *map(len, packed)]) // 4
        values = pa.array(np.frombuffer(b"".join(packed), "<i4"))
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)

    return token_ids(text)


def decode(spark: SparkSession, ids: Column | str, ranks_path: str) -> Column:
    """The bytes that an array of ids stands for (``binary``); empty for null. An unknown id is an error."""
    name = _shipped(spark, ranks_path)

    @F.arrow_udf("binary")
    def token_bytes(lists: pa.Array) -> pa.Array:
        tokens = _encoder(name).ranks.tokens
        return pa.array([b"".join([tokens[i] for i in ids.tolist()]) if len(ids) else b"" for ids in _lists(lists)], pa.binary())

    return token_bytes(ids)


def _lists(lists: pa.Array):
    values = lists.values.to_numpy(zero_copy_only=False)
    offsets = lists.offsets.to_numpy()
    for i, valid in enumerate(lists.is_valid().to_numpy(zero_copy_only=False)):
        yield values[offsets[i] : offsets[i + 1]] if valid else values[:0]

"""Whitening vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that only tasks hold. Each step multiplies it by one vector and its
transpose by the result, ``u = X v`` and ``X' u``, in one pass. The vectors v and u are kept orthogonal to all earlier
ones, so that X becomes a small bidiagonal matrix, whose singular value decomposition gives the principal components
and the deviation along each. A u is never stored: it is X times a short vector, and its products with earlier ones
follow from that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors per stored block and per product, few enough for the processor's cache.
BLOCK = 4096
#: Part of the largest singular value below which another one, or a residual, counts as nothing.
NOTHING = 1e-14
BLOCKS = "n long, least long, type string, data binary, sums array<long>"


@dataclass(frozen=True)
class Whitening:
    """``components``: unit vectors as columns, by falling ``variances``; ``sums`` and ``n`` give the mean exactly."""

    n: int
    sums: np.ndarray
    total_variance: float
    components: np.ndarray
    variances: np.ndarray
    #: Largest absolute entry of the covariance of the whitened vectors, less the identity.
    identity_error: float


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is not null and holds only finite numbers, with the length that most of these have."""
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.col(column).isNotNull() & finite)
    length = rows.groupBy(F.size(column).alias("length")).count().agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    return rows.where(F.size(column) == F.lit(length or 0))


def fit(vectors: DataFrame, column: str, folder: str, count: int = 16) -> Whitening | None:
    """Find up to ``count`` components of the distinct vectors of ``column`` (``array<long>``, equal lengths, no nulls).

    Directions without variance are no components. No rows give None. The vectors are stored under ``folder``, shared by
    all executors, and read once per step. There are at most as many steps as dimensions, and fewer once ``count``
    components are exact and the variance left is too small to hold another of their size.
    """
    spark = vectors.sparkSession
    vectors.select(column).distinct().mapInArrow(_blocks, BLOCKS).write.parquet(f"{folder}/vectors")
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/vectors")
    n = blocks.agg(F.sum("n")).first()[0]
    if not n:
        return None
    by_place = blocks.select(F.posexplode("sums").alias("place", "sum")).groupBy("place").agg(F.sum("sum").alias("sum"))
    sums = np.array([r["sum"] for r in sorted(by_place.collect())], np.int64)

    def total(of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum over all blocks of ``of(centred rows)``, an array of any shape, as a flat one."""

        def sum_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held = None
            for frame in frames:
                for block in frame.itertuples():
                    # In whole numbers first, so that a large common part of all entries costs no precision.
                    centred = np.frombuffer(block.data, block.type).reshape(block.n, -1) + (n * block.least - sums) / n
                    one = of(centred).ravel()
                    held = one if held is None else held + one
            if held is not None:
                yield pd.DataFrame({"place": np.arange(len(held)), "sum": held})

        found = blocks.select("n", "least", "type", "data").mapInPandas(sum_up, "place int, sum double").groupBy("place").agg(F.sum("sum").alias("sum"))
        return np.array([r["sum"] for r in sorted(found.collect())])

    square = float(total(lambda rows: np.square(rows).sum(axis=0)).sum())
    values, components = _bidiagonalise(lambda v: total(lambda rows: (rows @ v) @ rows), len(sums), square, count)
    variances = values**2 / n
    whitener = components / np.sqrt(variances)
    error = 0.0
    if len(values):
        covariance = total(lambda rows: (rows @ whitener).T @ (rows @ whitener)).reshape(len(values), -1) / n
        error = float(np.abs(covariance - np.eye(len(values))).max())
    return Whitening(n, sums, square / n, components, variances, error)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors in blocks: what their entries exceed the least one by, in the shortest whole numbers that hold it."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            rows = _matrix(batch.column(0).slice(start, BLOCK))
            least = int(rows.min()) if rows.size else 0
            kind = np.min_scalar_type(int(rows.max()) - least if rows.size else 0)
            yield pa.RecordBatch.from_pydict(
                {
                    "n": [len(rows)],
                    "least": [least],
                    "type": [kind.str],
                    "data": [(rows - least).astype(kind).tobytes()],
                    "sums": [rows.sum(axis=0).tolist()],
                },
                pa.schema([("n", pa.int64()), ("least", pa.int64()), ("type", pa.string()), ("data", pa.binary()), ("sums", pa.list_(pa.int64()))]),
            )


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _bidiagonalise(products: Callable[[np.ndarray], np.ndarray], size: int, square: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X and their right vectors (as columns), given ``v -> X' X v``.

    ``square`` is the sum of all squared singular values.
    """
    rng = np.random.default_rng(0)
    # Columns: v, the short vector p with u = X p, and X' u, of each step.
    right, left, back = np.zeros((3, size, 0))
    diagonal, above, link = [], [], 0.0
    v = _orthogonal(rng.standard_normal(size), right)
    while square > 0:
        right = np.column_stack([right, v])
        p = v - link * left[:, -1] if link else v
        z = products(p)
        for_earlier = left.T @ z
        p, z = p - left @ for_earlier, z - back @ for_earlier
        alpha = np.sqrt(max(0.0, p @ z))
        found = alpha > NOTHING * np.sqrt(square)
        p, z, alpha = (p / alpha, z / alpha, alpha) if found else (0 * p, 0 * z, 0.0)
        left, back = np.column_stack([left, p]), np.column_stack([back, z])
        diagonal.append(alpha)
        if len(diagonal) == size:
            break
        rest = z - right @ (right.T @ z)
        rest -= right @ (right.T @ rest)
        link = np.linalg.norm(rest)
        if link > NOTHING * np.sqrt(square):
            v = rest / link
        else:  # what was reached is complete; go on in another direction
            v, link = _orthogonal(rng.standard_normal(size), right), 0.0
        u, values, _ = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        wanted = values[:count]
        if len(wanted) == count and (link * np.abs(u[-1, :count]) <= NOTHING * values[0]).all() and square - (values**2).sum() < wanted[-1] ** 2:
            break
        above.append(link)
    if not diagonal:
        return np.zeros(0), np.zeros((size, 0))
    _, values, rows = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
    kept = min(count, int((values > size * NOTHING * values[0]).sum()))
    return values[:kept], right @ rows[:kept].T


def _orthogonal(v: np.ndarray, others: np.ndarray) -> np.ndarray:
    for _ in range(2):
        v = v - others @ (others.T @ v)
    return v / np.linalg.norm(v)


def apply(vectors: DataFrame, column: str, model: Whitening, key: str) -> DataFrame:
    """Whitened vectors, one row per row and component: ``key, component`` (from 1)``, deviation, whitened``.

    ``deviation`` is the exact squared distance from the mean, times the square of the number of fitted vectors; one
    beyond a long is an error. Rows with null or repeated keys stay.
    """
    n, sums, count = model.n, model.sums, len(model.variances)
    whitener = model.components / np.sqrt(model.variances)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column(1))
            if (np.square(n * rows.astype(float) - sums).sum(axis=1) > 2.0**63 - 2.0**12).any():
                raise OverflowError("a deviation does not fit a long")
            apart = n * rows - sums
            white = (apart / n) @ whitener
            each = pa.array(np.repeat(np.arange(len(rows)), count))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                    pa.array(np.repeat(np.square(apart).sum(axis=1), count)),
                    pa.array(white.ravel()),
                ],
                ["key", "component", "deviation", "whitened"],
            )

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, column).mapInArrow(whiten, f"key {kind}, component int, deviation long, whitened double").withColumnRenamed("key", key)

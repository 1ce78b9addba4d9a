"""Key fold: collapse repeated records of one key into one row.

Descriptive fields come from the key's first record and metric fields from its
last record, by an explicit order, so the result depends neither on read order
nor on how the input was split into batches. Both sides are ``min_by`` /
``max_by`` aggregates, which Spark computes partially on the map side: a hot
key (one title on a third of all pages) is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(rows: DataFrame, keys, order, first_cols, last_cols) -> DataFrame:
    """One row per key: ``first_cols`` from the lowest ``order``, ``last_cols`` from the highest."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    ord_ = F.struct(*[F.col(c) for c in order])
    aggs = [
        F.min_by(F.struct(*[F.col(c) for c in first_cols]), ord_).alias("_first"),
        F.max_by(F.struct(*[F.col(c) for c in last_cols]), ord_).alias("_last"),
    ]
    out = rows.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col(f"_first.{c}").alias(c) for c in first_cols], *[F.col(f"_last.{c}").alias(c) for c in last_cols]]
    return out.select(*cols)

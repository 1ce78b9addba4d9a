"""The landing table: every accepted envelope, partitioned by feed and day.

Rows are appended and never replaced; the latest copy of a page is chosen when
reading (``landed_view``). Appends are idempotent on the source key (for
messages ``topic, partition, offset``): rows already landed are skipped, which
also makes a replayed streaming micro-batch harmless. The existing-row check
joins on the partition columns as well, so Spark prunes the scan of the
landing table to the partitions the new rows touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.envelopes import PAGE_KEY, latest_copies
from sluice.plans.run import read_if_exists

PARTITION_COLS = ["type", "snapshot_date"]


def append(spark: SparkSession, rows: DataFrame, path: str, source_key, partition_cols=PARTITION_COLS) -> DataFrame:
    """Append ``rows`` not yet present (by ``source_key``) to the table at ``path``; returns the table.

    The existing rows are read only from the partitions the new rows touch:
    the distinct partition values of the new rows, feeds and days, become
    partition filters. ``rows`` is read several times, so it should be a stored table.
    """
    parts = list(partition_cols)
    existing = read_if_exists(spark, path)
    new = rows.dropDuplicates(list(source_key))
    if existing is None:
        _write(new, path, parts)
        return _table(spark, rows, path)
    seen = existing.select(*parts, *source_key)
    for c in parts:
        values = [r[0] for r in rows.select(c).distinct().collect()]
        known = [v for v in values if v is not None]
        cond = F.col(c).isin(known) if known else F.lit(False)
        if len(known) < len(values):
            cond = cond | F.col(c).isNull()
        seen = seen.where(cond)
    _write(new.join(seen, on=[*parts, *source_key], how="left_anti"), path, parts)
    return _table(spark, rows, path)


def _table(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """The landing table by its declared schema, as a table without rows has no file to tell it."""
    return spark.read.schema(rows.schema).parquet(path)


def _write(df: DataFrame, path: str, parts) -> None:
    """Append, grouping rows by partition first so each partition gets few files.

    The ``rebalance`` hint lets adaptive execution split a hot partition
    (one busy day) across tasks and merge small ones, instead of every task
    writing a file into every partition it happens to hold.
    """
    if parts:
        df.hint("rebalance", *parts).write.mode("append").partitionBy(*parts).parquet(path)
    else:
        df.write.mode("append").parquet(path)


def landed_view(table: DataFrame, order) -> DataFrame:
    """The latest copy per (type, snapshot_date, page) by ``order``."""
    return latest_copies(table, order=order, keys=PAGE_KEY)


def landed_records(view: DataFrame, envelope_col: str = "envelope") -> DataFrame:
    """Explode the ``data`` of landed envelope text into one row per record (``pos``, ``record``)."""
    from sluice.functions import json as J

    keep = [c for c in view.columns if c != envelope_col]
    data = J.array_at(J.parse(F.col(envelope_col), view.sparkSession), "$.data")
    return view.select(*keep, F.posexplode(data).alias("pos", "record"))

"""Gapless numbers within groups of any size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, by: list[str], order: str, name: str) -> DataFrame:
    """Add ``name``: numbers from 0 within each combination of ``by``, which must take few values.

    Rows are spread over buckets by a hash of ``order``, numbered within each bucket, and shifted by the
    sizes of the buckets before. These sizes are ``by`` x shuffle partitions rows, so they are broadcast.
    """
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(order, F.lit(7)), F.lit(buckets)))
    keys = [*by, "_bucket"]
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*keys).count().select(*keys, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return rows.withColumn(name, within).join(F.broadcast(sizes), keys).withColumn(name, F.col(name) - 1 + F.col("_before")).drop("_bucket", "_before")

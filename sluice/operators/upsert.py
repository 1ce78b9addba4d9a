"""Keyed partial upsert into a current-state table, and key-based deletes.

There is no MERGE on plain Parquet, so an upsert is a full outer join of the
current table with the folded incoming rows (both one row per key), and the
result is written to a new location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def upsert(target: DataFrame, incoming: DataFrame, key: str, metrics, columns, insert: str = "full") -> DataFrame:
    """Apply ``incoming`` (one row per key) to ``target``.

    * a key in both: every target field stays, ``metrics`` come from incoming (nulls included);
    * a new key: ``insert="full"`` takes every incoming field, ``insert="metrics"``
      only the key and ``metrics``, every other column null;
    * a target key without incoming rows stays unchanged.
    """
    if insert not in ("full", "metrics"):
        raise ValueError("insert must be 'full' or 'metrics'")
    types = dict(target.dtypes)
    t = target.select(*columns, F.lit(True).alias("_in_target")).alias("t")
    s = incoming.select(*columns, F.lit(True).alias("_in_source")).alias("s")
    joined = t.join(s, on=key, how="full_outer")
    in_t = F.coalesce(F.col("t._in_target"), F.lit(False))
    in_s = F.coalesce(F.col("s._in_source"), F.lit(False))
    out = [F.col(key)]
    for c in columns:
        if c == key:
            continue
        if c in metrics:
            out.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif insert == "full":
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.lit(None).cast(types[c])).alias(c))
    return joined.select(*out)


def first_n(table: DataFrame, key: str, n: int = 100) -> DataFrame:
    """The ``n`` rows with the smallest key (a top-k read; all rows when fewer exist)."""
    if n < 0:
        raise ValueError("n must be >= 0")
    return table.orderBy(F.col(key).asc_nulls_last()).limit(n)


def delete_by_keys(table: DataFrame, victims: DataFrame, key: str) -> DataFrame:
    """Every row of ``table`` whose key is not among ``victims``' keys."""
    return table.join(victims.select(key), on=key, how="left_anti")


def delete_first_n(table: DataFrame, key: str, n: int = 100) -> DataFrame:
    """Delete the documents ``first_n`` returns and keep the rest."""
    return delete_by_keys(table, first_n(table, key, n), key)

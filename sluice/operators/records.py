"""Binding exploded JSON records to typed title and ranking rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.schemas import RANKING_FIELDS, TITLE_RECORD_FIELDS


def bind_titles(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Typed title fields read by name from each record; extra keys are ignored.

    Any ``type`` key inside a record is ignored: the envelope's type stands.
    Adds ``_reject``: ``not_object`` or ``null_id`` for records that cannot be keyed.
    """
    rec = F.col(record_col)
    keep = [c for c in records.columns if c != record_col]
    bound = records.select(*keep, *J.bind(rec, TITLE_RECORD_FIELDS), J.is_object(rec).alias("_obj"))
    reason = F.when(~F.col("_obj"), F.lit("not_object")).when(F.col("id").isNull(), F.lit("null_id"))
    return bound.withColumn("_reject", reason).drop("_obj")


def bind_rankings(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Typed flat ranking rows read by name; ``_reject`` names rows that cannot be used.

    A null or empty nameCode, a null name or a null current_ranking rejects the row.
    """
    rec = F.col(record_col)
    keep = [c for c in records.columns if c != record_col]
    bound = records.select(*keep, *J.bind(rec, RANKING_FIELDS), J.is_object(rec).alias("_obj"))
    reason = (
        F.when(~F.col("_obj"), F.lit("not_object"))
        .when(F.col("nameCode").isNull() | (F.col("nameCode") == ""), F.lit("no_name_code"))
        .when(F.col("name").isNull(), F.lit("no_name"))
        .when(F.col("current_ranking").isNull(), F.lit("no_ranking"))
    )
    return bound.withColumn("_reject", reason).drop("_obj")


def kept(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("_reject").isNull()).drop("_reject")


def rejects(rows: DataFrame, *key_cols: str) -> DataFrame:
    return rows.where(F.col("_reject").isNotNull()).select(*key_cols, F.col("_reject").alias("reason"))

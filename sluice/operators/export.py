"""Bulk update and delete requests for a search index.

One update request per key: an action line naming the index and the document id, and
a body with the partial document (the refreshed metrics), the full insert
document, and ``doc_as_upsert``. Null fields are written out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEEP_NULLS = {"ignoreNullFields": "false"}


def update_requests(rows: DataFrame, index: str, id_col: str, doc_cols, upsert_cols) -> DataFrame:
    """Columns index, id, doc, upsert (JSON text) and doc_as_upsert."""
    return rows.select(
        F.lit(index).alias("index"),
        F.col(id_col).cast("string").alias("id"),
        F.to_json(F.struct(*[F.col(c) for c in doc_cols]), _KEEP_NULLS).alias("doc"),
        F.to_json(F.struct(*[F.col(c) for c in upsert_cols]), _KEEP_NULLS).alias("upsert"),
        F.lit(True).alias("doc_as_upsert"),
    )


def bulk_lines(requests: DataFrame) -> DataFrame:
    """Newline-delimited action and body lines, one request per row (column ``value``)."""
    action = F.to_json(F.struct(F.struct(F.col("index").alias("_index"), F.col("id").alias("_id")).alias("update")))
    body = F.concat(
        F.lit('{"doc":'), F.col("doc"), F.lit(',"upsert":'), F.col("upsert"),
        F.lit(',"doc_as_upsert":'), F.when(F.col("doc_as_upsert"), "true").otherwise("false"), F.lit("}"),
    )
    return requests.select(F.concat_ws("\n", action, body).alias("value"))


def delete_requests(rows: DataFrame, index: str, id_col: str) -> DataFrame:
    """Columns index and id, one row per document to delete."""
    return rows.select(F.lit(index).alias("index"), F.col(id_col).cast("string").alias("id"))


def delete_lines(requests: DataFrame) -> DataFrame:
    """One delete action line per request (column ``value``); a delete has no body line."""
    target = F.struct(F.col("index").alias("_index"), F.col("id").alias("_id"))
    return requests.select(F.to_json(F.struct(target.alias("delete"))).alias("value"))


def write_bulk(requests: DataFrame, path: str) -> None:
    bulk_lines(requests).write.mode("errorifexists").text(path)

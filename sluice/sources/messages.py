"""Topic messages: decoding and validating page envelopes.

A message carries Spark's Kafka columns ``key, value, topic, partition,
offset, timestamp``. An accepted envelope is a value that is UTF-8 JSON: an
object with an array ``data``, a ``type`` naming one of the feeds and an
integer ``page``. Every other message is rejected with the first reason that
applies: ``null_value``, ``not_utf8``, ``not_json`` or ``bad_envelope``.

The same functions work on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.functions.dates import utc_date
from sluice.schemas import FEEDS

MESSAGE_KEY = ["topic", "partition", "offset"]


def decode(messages: DataFrame, payload: bool = True) -> DataFrame:
    """Decode every message; ``error`` is null for accepted envelopes.

    Output columns: topic, partition, offset, message_ts, key, snapshot_date,
    envelope (the decoded text), type, page, data (array<variant>),
    record_count, error. Header columns are null for rejected messages.
    With ``payload=False`` the envelope text and data are left out, for jobs
    that only need the headers.
    """
    text = F.col("value").cast("string")
    parsed = messages.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("message_ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").isNull().alias("_null"),
        F.is_valid_utf8(text).alias("_utf8"),
        text.alias("envelope"),
        J.parse(F.when(F.is_valid_utf8(text), text), messages.sparkSession).alias("_v"),
    )
    v = F.col("_v")
    data = J.array_at(v, "$.data")
    etype = J.field(v, "$.type", "string")
    page = J.strict_int(v, "$.page")
    headed = parsed.select(
        "*", data.alias("_data"), etype.alias("_type"), page.alias("_page")
    )
    error = (
        F.when(F.col("_null"), F.lit("null_value"))
        .when(~F.col("_utf8"), F.lit("not_utf8"))
        .when(F.col("_v").isNull(), F.lit("not_json"))
        .when(
            F.col("_data").isNull()
            | F.col("_page").isNull()
            | ~F.coalesce(F.col("_type").isin(*FEEDS), F.lit(False)),
            F.lit("bad_envelope"),
        )
    )
    ok = error.isNull()
    out = headed.select(
        "topic",
        "partition",
        "offset",
        "message_ts",
        "key",
        utc_date(F.col("message_ts")).alias("snapshot_date"),
        F.when(ok, F.col("envelope")).alias("envelope"),
        F.when(ok, F.col("_type")).alias("type"),
        F.when(ok, F.col("_page")).alias("page"),
        F.when(ok, F.col("_data")).alias("data"),
        F.when(ok, F.size("_data")).alias("record_count"),
        error.alias("error"),
    )
    if not payload:
        out = out.drop("envelope", "data")
    return J.evaluate_once(out)


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNull()).drop("error")


def rejected(decoded: DataFrame) -> DataFrame:
    """One row per rejected message (copies of a message collapse after the projection)."""
    return decoded.where(F.col("error").isNotNull()).select(
        "topic", "partition", "offset", F.col("error").alias("reason")
    ).dropDuplicates(MESSAGE_KEY)

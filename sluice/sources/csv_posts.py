"""Labelled posts as CSV files with a header (``post_id,content,sentiment``).

Columns bind by position to a declared schema. Quotes inside values are
doubled and nothing is trimmed, so commas, quotes, tabs, newlines, surrounding
spaces and Unicode survive a round trip byte for byte. A null is written as an
empty unquoted field and the empty string as ``""``; the reader keeps them
apart by reading only an empty unquoted field as null (its null marker is a
NUL character, which never stands alone in a post). Reading needs
``multiLine`` because quoted fields may hold newlines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POSTS_SCHEMA = "post_id bigint, content string, sentiment string"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
_READ = {**_COMMON, "multiLine": "true", "nullValue": "\u0000"}


def read_labelled_csv(spark: SparkSession, path: str, schema: str = POSTS_SCHEMA, **options) -> DataFrame:
    return spark.read.options(**{**_READ, **options}).schema(schema).csv(path)


def write_labelled_csv(df: DataFrame, path: str, mode: str = "errorifexists", **options) -> None:
    df.write.mode(mode).options(**{**_COMMON, **options}).csv(path)

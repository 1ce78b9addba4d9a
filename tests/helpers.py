"""Building small input tables for tests; every record they produce is made up."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
RESPONSE_SCHEMA = "response_id bigint, feed string, requested_page int, fetched_at timestamp, http_status int, body string"


def ts(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 9, day, hour, minute)


def envelope(data, type_="movie", page=1) -> bytes:
    return json.dumps({"data": data, "type": type_, "page": page}, ensure_ascii=False).encode("utf-8")


def title(id_, **fields):
    rec = {"adult": False, "backdrop_path": None, "genre_ids": [1], "id": id_, "original_language": "en",
           "overview": "o", "popularity": 1.0, "poster_path": None, "vote_average": 5.0, "vote_count": 1}
    rec.update(fields)
    return rec


def message(offset, timestamp, value, topic="films", partition=0, key=b"movie"):
    return (key, value, topic, partition, offset, timestamp)


def write_tables(spark: SparkSession, folder: str, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def messages_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def responses_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def title_index_df(spark: SparkSession, rows=()) -> DataFrame:
    from sluice.schemas import TITLE_INDEX_FIELDS, ddl

    return spark.createDataFrame(list(rows), ddl(TITLE_INDEX_FIELDS))

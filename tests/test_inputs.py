"""Inputs as they come at scale or go wrong: tables of many files, text after JSON values, nothing accepted."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.functions.literals import parse_line
from sluice.jobs import JOBS
from sluice.sources.tables import read_table
from tests.helpers import MESSAGE_SCHEMA, RESPONSE_SCHEMA, message, ts, write_tables

STREAMS = ["stream_land", "stream_feeds_to_landing", "stream_topic_publish", "stream_text_clean", "stream_catalog_current",
           "stream_ranking_current", "custom_batch_handler"]


@pytest.fixture(scope="module")
def part_files(spark, tmp_path_factory):
    """The small tables, each as a folder of part files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("topic_messages", "feed_responses", "posts", "stop_words", "title_index", "ranking_index"):
        read_table(spark, source, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return source, folder


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_tables_of_one_and_of_many_files_alike(spark, part_files, name):
    one, many = (sorted(map(str, JOBS[name](spark, folder).collect())) for folder in part_files)
    assert one and one == many


@pytest.mark.parametrize("text, value", [
    ('{"a": 1}', '{"a":1}'), (' {"a": 1}\n', '{"a":1}'), ('{"a": 1, "a": 2}', '{"a":2}'), ("[1, 2]", "[1,2]"),
    ('{"a": 1} junk', None), ('{"a": 1}{"b": 2}', None), ("1, 2", None), ('{"a": 1}], [2', None), ("", None), ('{"a":', None),
])
def test_json_text_is_exactly_one_value(spark, text, value):
    row = spark.createDataFrame([(text,)], "text string").select(F.to_json(J.parse(F.col("text"), spark)).alias("value")).first()
    assert row["value"] == value


def test_ids_are_json_integers(spark):
    texts = [('{"id": 7}',), ('{"id": "7"}',), ('{"id": 7.5}',), ('{"id": true}',), ("{}",)]
    rows = spark.createDataFrame(texts, "text string").select(J.integer(J.parse(F.col("text"), spark), "$.id").alias("id")).collect()
    assert [r["id"] for r in rows] == [7, None, None, None, None]


def test_landing_jobs_return_no_rows_when_nothing_is_accepted(spark, tmp_path):
    messages = spark.createDataFrame([message(0, ts(1), None), message(1, ts(1), b"{} junk")], MESSAGE_SCHEMA)
    responses = spark.createDataFrame([(1, "movie", 1, ts(1), 502, "<html>")], RESPONSE_SCHEMA)
    files = spark.createDataFrame([("landing/a/movie_2024-09-01_1.json", "", ts(1))], "path string, content string, modified_at timestamp")
    folder = write_tables(spark, str(tmp_path), topic_messages=messages, feed_responses=responses, landed_files=files)
    for name in ("landing_write", "messages_to_landing", "feeds_to_landing", "files_to_landing"):
        assert JOBS[name](spark, folder).count() == 0


def test_odd_literal_lines_do_not_fail_the_job():
    entries, reason = parse_line(r"[{'a': '😀'}]")
    assert reason is None and json.loads(entries[0]) == {"a": "😀"}
    assert parse_line("[{'a': 0x" + "f" * 9000 + "}]") == (None, "unparsable")

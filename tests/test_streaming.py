"""Streams equal the batch result for every batch split, and survive restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sluice.jobs import JOBS
from sluice.operators.layers import LayeredTables
from sluice.sources.tables import read_table
from sluice.streaming import index_state as IS
from sluice.streaming import landing as SL
from sluice.streaming.sources import folder_stream


class Stopped(Exception):
    """Ends a stream in the middle of its work, as a crash would."""


def _stopping(handler, after: int | None):
    """``handler``, failing right after the given batch, before Spark can note that it is done."""
    done = []

    def handle(batch, batch_id):
        handler(batch, batch_id)
        done.append(batch_id)
        if len(done) == after:
            raise Stopped

    return handle


def _run(stream, handler, checkpoint: str, stops=(None,)) -> None:
    """Run a stream to its end, stopped after some batches and started again."""
    for after in stops:
        query = SL.start(stream.writeStream.foreachBatch(_stopping(handler(), after)), checkpoint)
        try:
            query.awaitTermination()
            return
        except StreamingQueryException as stopped:
            assert "Stopped" in str(stopped)


def _split(spark, sf001, out_dir, files=7):
    """The topic table as several files, late and early messages mixed across them."""
    path = os.path.join(out_dir, "topic")
    msgs = read_table(spark, sf001, "topic_messages")
    msgs.repartitionByRange(files, F.xxhash64("offset", "partition")).write.parquet(path)
    return path, msgs.schema


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_landing_stream_with_restarts_equals_batch(spark, data, out_dir):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], data)
    path, schema = _split(spark, sf001, out_dir)
    landing = os.path.join(out_dir, "landing")
    handler = lambda: SL.landing_handler(landing, SL.MESSAGES, SL.decoded_messages)
    _run(folder_stream(spark, path, schema, 1), handler, os.path.join(out_dir, "ck"), (2, 3, None))
    assert LayeredTables(spark, landing).rows(SL.MESSAGES).count() == read_table(spark, sf001, "topic_messages").count()
    assert sorted(SL.landed_messages(spark, landing).collect()) == sorted(JOBS["landing_write"](spark, sf001).collect())
    assert sorted(SL.rejected_messages(spark, landing).collect()) == sorted(JOBS["message_rejects"](spark, sf001).collect())
    view = sorted(SL.landed_message_view(spark, landing).collect())
    assert view == sorted(JOBS["messages_to_landing"](spark, sf001).collect())


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_index_stream_with_restarts_equals_batch(spark, data, out_dir):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], data)
    path, schema = _split(spark, sf001, out_dir, files=9)
    state = os.path.join(out_dir, "state")
    _run(folder_stream(spark, path, schema, 1), lambda: IS.index_batch_handler(IS.TITLE_INDEX, state), os.path.join(out_dir, "ck"), (3, 2, None))
    got = IS.current_index(spark, state, read_table(spark, sf001, "title_index"), IS.TITLE_INDEX)
    assert sorted(got.collect()) == sorted(JOBS["catalog_current"](spark, sf001).collect())


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_ranking_stream_in_many_batches_equals_batch(spark, data, out_dir):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], data)
    path, schema = _split(spark, sf001, out_dir, files=5)
    state = os.path.join(out_dir, "state")
    _run(folder_stream(spark, path, schema, 1), lambda: IS.index_batch_handler(IS.RANKING_INDEX, state), os.path.join(out_dir, "ck"))
    got = IS.current_index(spark, state, read_table(spark, sf001, "ranking_index"), IS.RANKING_INDEX)
    assert sorted(got.collect()) == sorted(JOBS["ranking_current"](spark, sf001).collect())


def test_subscribe_latest_skips_what_exists_and_continues(spark, sf001, out_dir):
    from sluice.streaming import jobs as J

    path, schema = _split(spark, sf001, out_dir, files=2)
    group = os.path.join(out_dir, "group")
    J.subscribe(spark, folder_stream(spark, path, schema), "films", group, "latest").awaitTermination()
    assert J.read_by_group(spark, group).count() == 0
    extra = read_table(spark, sf001, "topic_messages").where("topic = 'films'").withColumn("offset", F.col("offset") + 1000)
    extra.write.mode("append").parquet(path)
    J.subscribe(spark, folder_stream(spark, path, schema), "films", group, "latest").awaitTermination()
    assert J.read_by_group(spark, group).count() == extra.count()
    J.subscribe(spark, folder_stream(spark, path, schema), "films", group, "latest").awaitTermination()
    assert J.read_by_group(spark, group).count() == extra.count()


def test_subscribe_latest_on_an_empty_topic_reads_what_arrives_later(spark, sf001, out_dir):
    from sluice.streaming import jobs as J

    msgs = read_table(spark, sf001, "topic_messages")
    path = os.path.join(out_dir, "topic")
    msgs.limit(0).write.parquet(path)
    group = os.path.join(out_dir, "group")
    J.subscribe(spark, folder_stream(spark, path, msgs.schema), "films", group, "latest").awaitTermination()
    assert J.read_by_group(spark, group).count() == 0
    msgs.write.mode("append").parquet(path)
    J.subscribe(spark, folder_stream(spark, path, msgs.schema), "films", group, "latest").awaitTermination()
    assert J.read_by_group(spark, group).count() == msgs.where("topic = 'films'").count()


def test_poll_stream_delivers_whole_sweeps(spark, sf001):
    polled = JOBS["stream_poll"](spark, sf001)
    saved = read_table(spark, sf001, "feed_responses")
    assert polled.count() == saved.count()
    sweep = F.floor((F.unix_micros("fetched_at") - F.unix_micros(F.lit("2024-09-01 00:00:00").cast("timestamp"))) / 21_600_000_000)
    want = saved.select("response_id", sweep.cast("int").alias("sweep"))
    assert sorted(polled.select("response_id", "sweep").collect()) == sorted(want.collect())


def test_poll_stream_delivers_early_and_late_saved_responses(spark, out_dir):
    from sluice.streaming import jobs as J

    def save(*rows):
        made_up = spark.createDataFrame(rows, "response_id long, feed string, requested_page int, at string, http_status int, body string")
        made_up = made_up.withColumn("fetched_at", F.to_timestamp("at")).drop("at")
        made_up.write.mode("append").parquet(os.path.join(out_dir, "feed_responses.parquet"))

    def polled():
        return sorted(tuple(r) for r in J.stream_poll(spark, out_dir, os.path.join(out_dir, "run")).select("response_id", "sweep").collect())

    save((1, "movie", 1, "2024-08-31T23:00:00Z", 200, "{}"), (2, "movie", 1, "2024-09-01T07:00:00Z", 200, "{}"), (3, "tv", 1, None, 500, None))
    first = sorted([(1, -1), (2, 1), (3, None)])
    assert polled() == first
    assert polled() == first
    save((4, "movie", 2, "2024-09-01T08:00:00Z", 200, "{}"), (5, "movie", 3, "2024-08-31T23:30:00Z", 200, "{}"))
    assert polled() == [*first, (4, 1), (5, -1)]
    save((6, "movie", 1, "2024-09-01T13:00:00Z", 200, "{}"))
    assert polled() == [*first, (4, 1), (5, -1), (6, 2)]


def test_publish_stream_publishes_each_response_once_across_restarts(spark, sf001, out_dir):
    from sluice.plans import feeds
    from sluice.streaming import jobs as J

    responses = read_table(spark, sf001, "feed_responses")
    path = os.path.join(out_dir, "responses")
    responses.repartitionByRange(6, "fetched_at").write.parquet(path)
    published = os.path.join(out_dir, "messages")
    handler = lambda: J.publish_batch_handler(published, os.path.join(out_dir, "q"))
    _run(folder_stream(spark, path, responses.schema, 1), handler, os.path.join(out_dir, "ck"), (2, 2, None))
    got = spark.read.parquet(published)
    assert got.count() == got.select("response_id").distinct().count()
    want = feeds.published_view(feeds.messages(responses)).collect()
    assert sorted(feeds.published_view(got).collect()) == sorted(want)

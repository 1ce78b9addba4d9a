"""Streaming versions of the landing, index, publishing and cleaning jobs.

Each job reads its input table as a stream, runs a bounded
(``availableNow``) checkpointed query under a fresh run folder and returns
the resulting table read back as a batch DataFrame.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators import text as TX
from sluice.operators.layers import LayeredTables, Table, batch_handler
from sluice.plans import feeds
from sluice.plans.run import Run, read_if_exists
from sluice.sources import feed_source
from sluice.sources import responses as R
from sluice.sources.feed_presets import sweep_of
from sluice.sources.messages import MESSAGE_KEY
from sluice.sources.tables import read_table
from sluice.streaming import index_state as IS
from sluice.streaming import landing as SL
from sluice.streaming.sources import table_stream


def stream_land(spark: SparkSession, tables: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the topics as a stream into the landing table; returns the landed view."""
    run = Run(spark, out, "stream_land")
    stream = table_stream(spark, tables, "topic_messages", max_files_per_trigger)
    SL.start_message_landing(stream, run.path("landing"), run.path("checkpoint")).awaitTermination()
    return SL.landed_message_view(spark, run.path("landing"))


def landing_compact(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Land all topic messages, then remove page copies that a later copy of the same day supersedes.

    One row per feed and day tells how many copies it held and lost. A later run with the same ``out`` lands what is new.
    """
    run = Run(spark, out, "landing_compact")
    SL.start_message_landing(table_stream(spark, tables, "topic_messages"), run.path("landing"), run.path("checkpoint")).awaitTermination()
    return SL.compact(spark, run.path("landing"))


def _index_stream(spark: SparkSession, tables: str, spec: IS.IndexSpec, start_table: str, label: str, out: str | None) -> DataFrame:
    run = Run(spark, out, label)
    stream = table_stream(spark, tables, "topic_messages")
    SL.start(stream.writeStream.foreachBatch(IS.index_batch_handler(spec, run.path("state"))), run.path("checkpoint")).awaitTermination()
    return IS.current_index(spark, run.path("state"), read_table(spark, tables, start_table), spec)


def stream_catalog_current(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The title index kept current from the films topic, upserting every micro-batch."""
    return _index_stream(spark, tables, IS.TITLE_INDEX, "title_index", "stream_catalog_current", out)


def stream_ranking_current(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The team ranking index kept current from the sports topic, upserting every micro-batch."""
    return _index_stream(spark, tables, IS.RANKING_INDEX, "ranking_index", "stream_ranking_current", out)


def stream_feeds_to_landing(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Saved feed responses streamed straight into the landing table; returns the landed view."""
    run = Run(spark, out, "stream_feeds_to_landing")
    SL.start_response_landing(table_stream(spark, tables, "feed_responses"), run.path("landing"), run.path("checkpoint")).awaitTermination()
    return SL.landed_response_view(spark, run.path("landing")).select("type", "snapshot_date", "page", "response_id", "record_count")


def publish_batch_handler(messages_path: str | None, quarantine_path: str, kafka_options: dict | None = None):
    """A foreachBatch handler publishing accepted responses.

    A replayed batch adds nothing to a topic table at ``messages_path``. With ``kafka_options`` messages go to a live
    topic instead, where a replay sends them again.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        dec = R.decode(batch).persist()
        SL.append_batch(spark, R.rejected(dec), quarantine_path, ["response_id"], batch_id)
        messages = feeds.messages(batch, dec)
        if kafka_options:
            feeds.publish(messages, kafka_options)
        else:
            SL.append_batch(spark, messages, messages_path, ["response_id"], batch_id, partition_cols=("topic",))
        dec.unpersist()

    return handle


def start_publishing(responses: DataFrame, quarantine_path: str, checkpoint: str, messages_path: str | None = None,
                     kafka_options: dict | None = None, processing_time: str | None = None):
    """Publish a stream of responses to a live topic (``kafka_options``) or a topic table (``messages_path``)."""
    if not kafka_options and not messages_path:
        raise ValueError("give kafka_options or messages_path")
    handler = publish_batch_handler(messages_path, quarantine_path, kafka_options=kafka_options)
    return SL.start(responses.writeStream.foreachBatch(handler), checkpoint, processing_time)


def stream_topic_publish(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Feed responses published to their topics as a stream; shows each message with its header."""
    run = Run(spark, out, "stream_topic_publish")
    stream = table_stream(spark, tables, "feed_responses")
    q = start_publishing(stream, run.path("quarantine/responses"), run.path("checkpoint"), run.path("messages"))
    q.awaitTermination()
    published = read_if_exists(spark, run.path("messages"))
    if published is None:
        return spark.createDataFrame([], "response_id bigint, topic string, key string, type string, page int, record_count int")
    return feeds.published_view(published).select("response_id", "topic", "key", "type", "page", "record_count")


def stream_text_clean(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Posts cleaned row by row as they stream in, written by the exactly-once file sink."""
    run = Run(spark, out, "stream_text_clean")
    words = read_table(spark, tables, "stop_words")
    cleaned = TX.text_clean(table_stream(spark, tables, "posts"), words)
    q = (
        cleaned.writeStream.format("parquet").option("path", run.path("cleaned"))
        .option("checkpointLocation", run.path("checkpoint")).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.schema(cleaned.schema).parquet(run.path("cleaned"))


def subscribe_handler(out_path: str):
    """Records what a consumer group reads: topic, partition, offset, key and timestamp."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        rows = batch.select(
            "topic", "partition", "offset", F.col("key").cast("string").alias("key"), F.col("timestamp").alias("message_ts")
        )
        SL.append_batch(spark, rows, out_path, MESSAGE_KEY, batch_id)

    return handle


def _skip(batch: DataFrame, batch_id: int) -> None:
    return None


def subscribe(spark: SparkSession, messages: DataFrame, topic: str, group_dir: str, start: str = "latest"):
    """Start (or resume) a consumer group on one topic; offsets live in ``group_dir``.

    On a group's first start with ``start="latest"``, a seek run first moves
    the group's offsets past every message present, reading none of them, as
    Kafka's ``latest`` starting offset does; a marker table records that the
    group has started. Later starts continue from the committed offsets.
    """
    if start not in ("latest", "earliest"):
        raise ValueError("start must be 'latest' or 'earliest'")
    stream = messages.where(F.col("topic") == topic)
    offsets = f"{group_dir}/offsets"
    if read_if_exists(spark, f"{group_dir}/started") is None:
        if start == "latest":
            seek = stream.writeStream.foreachBatch(_skip).option("checkpointLocation", offsets).trigger(availableNow=True).start()
            seek.awaitTermination()
        spark.createDataFrame([(start,)], "start string").write.mode("errorifexists").parquet(f"{group_dir}/started")
    handler = subscribe_handler(f"{group_dir}/read")
    return stream.writeStream.foreachBatch(handler).option("checkpointLocation", offsets).trigger(availableNow=True).start()


def read_by_group(spark: SparkSession, group_dir: str) -> DataFrame:
    rows = read_if_exists(spark, f"{group_dir}/read")
    if rows is None:
        return spark.createDataFrame([], "topic string, partition int, offset bigint, key string, message_ts timestamp")
    return rows.drop("batch").dropDuplicates(MESSAGE_KEY)  # copies of a message may arrive in several batches


def topic_subscribe(spark: SparkSession, tables: str, topic: str = "films", start: str = "latest", out: str | None = None) -> DataFrame:
    """What one consumer group reads from a topic, starting at ``start`` on its first run."""
    run = Run(spark, out, "topic_subscribe")
    q = subscribe(spark, table_stream(spark, tables, "topic_messages"), topic, run.path("group"), start)
    q.awaitTermination()
    return read_by_group(spark, run.path("group"))


def run_handler(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    """Run a user-supplied ``handler(batch_df, batch_id)`` on every micro-batch."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=available_now).start()


def batch_summary_handler(out_path: str):
    """A handler appending one row per (batch, topic): messages, accepted and rejected counts."""
    from sluice.sources import messages as M

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        dec = M.decode(batch).select("topic", "partition", "offset", "error").dropDuplicates(M.MESSAGE_KEY)
        summary = dec.groupBy("topic").agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("error").isNull()).alias("accepted"),
            F.count_if(F.col("error").isNotNull()).alias("rejected"),
        ).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        SL.append_batch(batch.sparkSession, summary, out_path, ["topic"], batch_id)

    return handle


def custom_batch_handler(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """A per-batch summary handler run on the topic stream; returns what it wrote."""
    run = Run(spark, out, "custom_batch_handler")
    q = run_handler(table_stream(spark, tables, "topic_messages"), batch_summary_handler(run.path("summary")), run.path("checkpoint"))
    q.awaitTermination()
    summary = read_if_exists(spark, run.path("summary"))
    if summary is None:
        return spark.createDataFrame([], "batch_id bigint, topic string, messages bigint, accepted bigint, rejected bigint")
    return summary.select("batch_id", "topic", "messages", "accepted", "rejected")


def with_sweep(responses: DataFrame) -> DataFrame:
    """Add the polling sweep: whole periods of six hours since the first of September 2024 (UTC), negative before."""
    return responses.withColumn("sweep", sweep_of("fetched_at"))


#: Responses delivered so far.
POLLED = Table("polled", "response_id long, feed string, requested_page int, sweep int", ("response_id",), ("sweep",))


def poll(spark: SparkSession, tables: str, polled: str, checkpoint: str) -> StreamingQuery:
    """Start a stream that delivers saved responses under ``polled``, one whole sweep per micro-batch.

    A sweep counts once all of it is written: a stop in the middle of one leaves it to the next start. That one also
    delivers pages of earlier sweeps that were saved since.
    """
    feed_source.register(spark)
    counts = with_sweep(read_table(spark, tables, "feed_responses")).groupBy("sweep").count().collect()

    def deliver(done: LayeredTables, batch: DataFrame) -> None:
        turn = batch.first()
        responses = with_sweep(read_table(batch.sparkSession, tables, "feed_responses"))
        if turn["late"]:
            due = responses.where(F.col("sweep").isNull() | (F.col("sweep") <= F.lit(turn["sweep"]).cast("int")))
            due = due.join(done.rows(POLLED).select("response_id"), "response_id", "left_anti")
        else:
            due = responses.where(F.col("sweep") == turn["sweep"])
        done.add(POLLED, due)

    stream = spark.readStream.format("sluice_sweeps").option("saved", json.dumps([list(r) for r in counts])).load()
    return SL.start(stream.writeStream.foreachBatch(batch_handler(polled, deliver)), checkpoint, "0 seconds")


def stream_poll(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Saved feed responses replayed as a stream of whole polling sweeps.

    A later run with the same ``out`` delivers what was saved since, late pages of earlier sweeps included.
    """
    run = Run(spark, out, "stream_poll")
    query = poll(spark, tables, run.path("polled"), run.path("checkpoint"))
    query.processAllAvailable()
    query.stop()
    return LayeredTables(spark, run.path("polled")).rows(POLLED).select("response_id", "feed", "sweep", "requested_page")


def custom_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Page requests fetched through a fetch function (here: replaying saved bodies), then validated."""
    saved = read_table(spark, tables, "feed_responses")
    requests = saved.select(
        "response_id", "feed", "requested_page", "fetched_at",
        F.col("http_status").alias("saved_status"), F.col("body").alias("saved_body"),
    )
    fetched = feed_source.fetch_pages(requests, feed_source.replay_saved)
    dec = R.decode(fetched)
    return dec.select(
        "response_id", "feed", "requested_page", "http_status",
        F.when(F.col("error").isNull(), F.col("page")).alias("page"), F.col("error").alias("reason"),
        F.when(F.col("error").isNull() & (F.col("feed") == "sport_ranking"), F.size("rankings"))
        .when(F.col("error").isNull(), F.size("results")).alias("record_count"),
    )

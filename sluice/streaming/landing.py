"""Landing streams: topic messages or feed responses into a landing table.

Each micro-batch is decoded and written once, accepted and rejected rows together, and counts from one commit on
(``operators.layers``): a stop at any moment leaves either all of a batch or nothing of it, and a replayed batch adds
nothing. The landed view (latest copy per page) is chosen when reading, so the result is the same for every batch split,
trigger interval or restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sluice.operators import landing
from sluice.operators.envelopes import MESSAGE_ORDER, PAGE_KEY, latest_copies
from sluice.operators.layers import LayeredTables, Table, batch_handler
from sluice.plans import feeds
from sluice.plans.topics import LANDED_COLUMNS
from sluice.sources import messages as M
from sluice.sources import responses as R

#: Every message or response of the stream; ``reason`` is null for accepted ones, which have an envelope.
MESSAGES = Table(
    "messages",
    "topic string, partition int, offset long, message_ts timestamp, type string, page int, record_count int, envelope string, reason string, snapshot_date date",
    tuple(M.MESSAGE_KEY),
    ("type", "snapshot_date"),
)
RESPONSES = Table(
    "responses",
    "response_id long, fetched_at timestamp, feed string, http_status int, type string, topic string, page int, record_count int, envelope string, reason string, "
    "snapshot_date date",
    ("response_id",),
    ("type", "snapshot_date"),
)


def append_batch(spark: SparkSession, rows: DataFrame, path: str, key, batch_id: int, partition_cols=()) -> None:
    """Append a micro-batch to its own partition ``batch``, where a replay finds the rows it wrote before.

    The cost depends on the batch alone, not on what earlier ones wrote.
    """
    landing.append(spark, rows, f"{path}/batch={batch_id}", key, partition_cols)


def start(writer: DataStreamWriter, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Start a query that drains what is there and stops or, with ``processing_time``, runs until stopped."""
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def landing_handler(path: str, table: Table, decode: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch handler that lands ``decode(batch)`` in ``table`` under ``path``."""
    return batch_handler(path, lambda tables, batch: tables.add(table, decode(batch)))


def decoded_messages(batch: DataFrame) -> DataFrame:
    return M.decode(batch).withColumnRenamed("error", "reason")


def decoded_responses(batch: DataFrame) -> DataFrame:
    return feeds.all_envelopes(R.decode(batch)).withColumnRenamed("error", "reason")


def start_message_landing(messages: DataFrame, path: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Land a stream of topic messages under ``path``."""
    return start(messages.writeStream.foreachBatch(landing_handler(path, MESSAGES, decoded_messages)), checkpoint, processing_time)


def start_response_landing(responses: DataFrame, path: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Land a stream of feed responses under ``path``."""
    return start(responses.writeStream.foreachBatch(landing_handler(path, RESPONSES, decoded_responses)), checkpoint, processing_time)


def landed_messages(spark: SparkSession, path: str) -> DataFrame:
    """Every accepted message once."""
    rows = LayeredTables(spark, path).rows(MESSAGES).where(F.col("reason").isNull())
    return rows.select(*LANDED_COLUMNS).dropDuplicates(M.MESSAGE_KEY)


def rejected_messages(spark: SparkSession, path: str) -> DataFrame:
    """Every message that cannot be landed once, with its reason."""
    rows = LayeredTables(spark, path).rows(MESSAGES).where(F.col("reason").isNotNull())
    return rows.select(*M.MESSAGE_KEY, "reason").dropDuplicates(M.MESSAGE_KEY)


def landed_message_view(spark: SparkSession, path: str) -> DataFrame:
    """The latest copy of each page per day."""
    return latest_copies(landed_messages(spark, path), order=MESSAGE_ORDER).select(*LANDED_COLUMNS)


def landed_response_view(spark: SparkSession, path: str) -> DataFrame:
    """The latest response of each page per day."""
    rows = LayeredTables(spark, path).rows(RESPONSES).where(F.col("reason").isNull())
    return latest_copies(rows.select("type", "snapshot_date", "page", "response_id", "record_count", "fetched_at"), order=feeds.RESPONSE_ORDER)


def compact(spark: SparkSession, path: str) -> DataFrame:
    """Keep only the latest copy of each page per day in the table that messages land in, and all rejected messages.

    Readers see the table before or after, never a mix, and a stopped run changes nothing. Returns what each day held
    and lost: ``type, snapshot_date, copies, kept, removed, removed_bytes``. Headers alone tell which copies stay, and
    each text is then written once.
    """
    tables = LayeredTables(spark, path)
    rows = tables.rows(MESSAGES)
    headers = rows.where(F.col("reason").isNull()).select(*PAGE_KEY, *MESSAGE_ORDER, "topic", F.octet_length("envelope").alias("bytes"))
    latest = F.max_by(F.struct("topic", "partition", "offset", "bytes"), F.struct(*MESSAGE_ORDER)).alias("latest")
    pages = headers.dropDuplicates(M.MESSAGE_KEY).groupBy(*PAGE_KEY).agg(F.count("*").alias("copies"), F.sum("bytes").alias("bytes"), latest)
    pages = tables.stored(pages)
    kept = rows.join(pages.select("latest.topic", "latest.partition", "latest.offset"), M.MESSAGE_KEY, "left_semi").unionByName(rows.where(F.col("reason").isNotNull()))
    tables.add(MESSAGES, MESSAGES.newest(kept), replace=True)
    tables.commit(tables.batch)
    days = pages.groupBy("type", "snapshot_date").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("kept"), F.sum(F.col("bytes") - F.col("latest.bytes")).alias("removed_bytes")
    )
    return days.select("type", "snapshot_date", "copies", "kept", (F.col("copies") - F.col("kept")).alias("removed"), "removed_bytes")

"""Jobs over topic messages: validation, landing and flat views of envelopes.

Messages are Spark's Kafka columns (key, value, topic, partition, offset,
timestamp); the ``topic_messages`` table holds what a consumer of the
``films`` and ``sports`` topics saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.dates import iso_date
from sluice.operators import landing, normalize, records
from sluice.operators.envelopes import MESSAGE_ORDER, explode_records, latest_copies
from sluice.plans.run import Run
from sluice.schemas import TITLE_FEEDS, TITLE_METRICS, TITLE_RECORD_FIELDS
from sluice.sources import messages as M
from sluice.sources.tables import read_table

LANDED_COLUMNS = ["type", "snapshot_date", "page", "topic", "partition", "offset", "message_ts", "record_count"]


def read_messages(spark: SparkSession, tables: str, topic: str | None = None) -> DataFrame:
    df = read_table(spark, tables, "topic_messages")
    return df.where(F.col("topic") == topic) if topic else df


def accepted_envelopes(messages: DataFrame) -> DataFrame:
    return M.accepted(M.decode(messages))


def latest_envelopes(messages: DataFrame, types=None) -> DataFrame:
    """The latest accepted copy per (type, snapshot_date, page); rejected messages never win.

    Only the parsed records are shuffled, not the text that they came from.
    """
    env = M.accepted(M.decode(messages)).drop("envelope", "key")
    if types:
        env = env.where(F.col("type").isin(*types))
    return latest_copies(env, order=MESSAGE_ORDER)


# --- message-level views -------------------------------------------------------------


def json_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Decode every message's bytes into envelope headers, with a reason for each failure."""
    dec = M.decode(read_messages(spark, tables), payload=False)
    return dec.select("topic", "partition", "offset", "type", "page", "record_count", "error").dropDuplicates(M.MESSAGE_KEY)


def message_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Messages that cannot be landed, with the first reason that applies."""
    return M.rejected(M.decode(read_messages(spark, tables), payload=False))


def landing_key(spark: SparkSession, tables: str) -> DataFrame:
    """Each accepted message's UTC arrival day and the landing file name it maps to."""
    env = M.accepted(M.decode(read_messages(spark, tables), payload=False))
    name = F.format_string("%s_%s_%d.json", F.col("type"), iso_date(F.col("snapshot_date")), F.col("page"))
    return env.select("topic", "partition", "offset", "snapshot_date", name.alias("file_name")).dropDuplicates(M.MESSAGE_KEY)


def latest_page(spark: SparkSession, tables: str) -> DataFrame:
    """The last copy of each feed page per day, as overwriting landing files kept it."""
    headers = M.accepted(M.decode(read_messages(spark, tables), payload=False))
    return latest_copies(headers, order=MESSAGE_ORDER).select(
        "type", "snapshot_date", "page", "topic", "partition", "offset"
    )


def land_messages(spark: SparkSession, messages: DataFrame, landing_path: str, decoded: DataFrame | None = None) -> DataFrame:
    """Append accepted envelopes (raw text kept) to the landing table at ``landing_path``; returns the table."""
    dec = decoded if decoded is not None else M.decode(messages)
    env = M.accepted(dec).select(*LANDED_COLUMNS, "envelope")
    return landing.append(spark, env, landing_path, M.MESSAGE_KEY)


def landing_write(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Append every accepted envelope to the landing table; a second write adds nothing."""
    run = Run(spark, out, "landing_write")
    msgs = read_messages(spark, tables)
    dec = run.write_and_read(M.decode(msgs).drop("data"), "decoded")
    run.quarantine(M.rejected(dec), "messages")
    table = land_messages(spark, msgs, run.path("landing"), dec)
    return table.select(*LANDED_COLUMNS)


def messages_to_landing(spark: SparkSession, tables: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """Land accepted envelopes, then read the latest copy per feed, day and page."""
    run = Run(spark, out, "messages_to_landing", strict)
    msgs = read_messages(spark, tables)
    dec = run.write_and_read(M.decode(msgs).drop("data"), "decoded")
    run.quarantine(M.rejected(dec), "messages")
    table = land_messages(spark, msgs, run.path("landing"), dec).select(*LANDED_COLUMNS)
    return landing.landed_view(table, MESSAGE_ORDER).select(*LANDED_COLUMNS)


# --- record-level views --------------------------------------------------------------


RECORD_KEY = ["topic", "partition", "offset", "pos"]


def exploded(spark: SparkSession, tables: str, topic: str | None = None) -> DataFrame:
    """Every accepted envelope (all copies) exploded to one row per record.

    Copies of one message give identical rows; jobs keyed by message drop them
    after projecting their output (``RECORD_KEY``).
    """
    env = accepted_envelopes(read_messages(spark, tables, topic))
    return explode_records(env.select("topic", "partition", "offset", "type", "page", "snapshot_date", "data"))


def envelope_explode(spark: SparkSession, tables: str) -> DataFrame:
    """One row per record of every accepted envelope, tagged with the envelope's type."""
    from sluice.functions import json as J

    rows = exploded(spark, tables)
    return rows.select(
        "topic", "partition", "offset", "pos", "type", "page",
        F.when(F.col("type").isin(*TITLE_FEEDS), J.integer(F.col("record"), "$.id")).alias("id"),
        F.when(F.col("type") == "sport_ranking", J.field(F.col("record"), "$.nameCode", "string")).alias("nameCode"),
    ).dropDuplicates(RECORD_KEY)


def film_records(spark: SparkSession, tables: str) -> DataFrame:
    """Typed title rows of every accepted films-topic envelope (all copies)."""
    rows = exploded(spark, tables, "films").where(F.col("type").isin(*TITLE_FEEDS))
    return records.bind_titles(rows)


def catalog_union(spark: SparkSession, tables: str) -> DataFrame:
    """Series rows appended to film rows by name; title and name stay separate columns."""
    rows = film_records(spark, tables)
    return rows.select("topic", "partition", "offset", "pos", "type", "id", "title", "name").dropDuplicates(RECORD_KEY)


def default_empty_dates(spark: SparkSession, tables: str) -> DataFrame:
    rows = normalize.default_empty_dates(film_records(spark, tables))
    return rows.select("topic", "partition", "offset", "pos", "release_date", "first_air_date").dropDuplicates(RECORD_KEY)


def default_empty_strings(spark: SparkSession, tables: str) -> DataFrame:
    rows = normalize.default_empty_strings(film_records(spark, tables))
    return rows.select(
        "topic", "partition", "offset", "pos", "title", "original_title", "name", "original_name",
        "overview", "original_language", "backdrop_path", "poster_path",
    ).dropDuplicates(RECORD_KEY)


def update_projection(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Key and updatable metrics of each title record; a record missing one of those keys is rejected."""
    from sluice.functions import json as J

    run = Run(spark, out, "update_projection")
    rows = exploded(spark, tables, "films").where(F.col("type").isin(*TITLE_FEEDS))
    rec = F.col("record")
    missing = None
    for k in ["id", *TITLE_METRICS]:
        cond = ~J.has_key(rec, k)
        missing = cond if missing is None else (missing | cond)
    checked = rows.select(
        "topic", "partition", "offset", "pos",
        J.integer(rec, "$.id").alias("id"),
        J.field(rec, "$.popularity", "double").alias("popularity"),
        J.field(rec, "$.vote_average", "double").alias("vote_average"),
        J.field(rec, "$.vote_count", "bigint").alias("vote_count"),
        missing.alias("_missing"),
    )
    checked = checked.dropDuplicates(RECORD_KEY)
    run.quarantine(
        checked.where("_missing").select("topic", "partition", "offset", "pos", F.lit("missing_field").alias("reason")),
        "records",
    )
    return checked.where(~F.col("_missing")).drop("_missing")


def title_records_of(winners: DataFrame) -> DataFrame:
    """Typed, unnormalised title rows of winning page copies, ``_reject`` flagging unusable ones."""
    env = winners.where(F.col("type").isin(*TITLE_FEEDS))
    rows = explode_records(env.select("type", "snapshot_date", "page", "topic", "partition", "offset", "data"))
    return records.bind_titles(rows)


def latest_title_records(messages: DataFrame) -> DataFrame:
    """Typed, unnormalised title rows from the latest copy of every films page.

    Carries ``_reject`` for records without an id (or not an object).
    """
    return title_records_of(latest_envelopes(messages.where(F.col("topic") == "films"), types=TITLE_FEEDS))


def landing_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Flat, cleaned title rows from the latest copy of every landed film and series page."""
    rows = records.kept(latest_title_records(read_messages(spark, tables)))
    rows = normalize.normalize_titles(rows)
    return rows.select("type", "snapshot_date", "page", "pos", *[n for n, _ in TITLE_RECORD_FIELDS])

"""The current-state title index.

The index holds one document per title ``id`` (films and series share one id
space). Loading new snapshots refreshes only ``popularity``, ``vote_average``
and ``vote_count``; every other field keeps the value it was first indexed
with. New ids are inserted whole (``insert="full"``) or, as a literal
``doc_as_upsert`` load does, with their metrics only (``insert="metrics"``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import export, normalize, records, upsert
from sluice.operators.envelopes import explode_records, latest_copies_or_rejects
from sluice.operators.fold import fold
from sluice.operators.layers import LayeredTables, Table, among, bucket_of
from sluice.plans.run import Run
from sluice.plans.topics import accepted_envelopes, latest_title_records, read_messages, title_records_of
from sluice.schemas import TITLE_COLUMNS, TITLE_FEEDS, TITLE_INDEX_FIELDS, TITLE_INDEX_NAME, TITLE_METRICS, ddl
from sluice.sources import messages as M
from sluice.sources.tables import read_table

# Snapshot order of title records: movies before series, then day, page and position.
SNAPSHOT_ORDER = ["_type_rank", "snapshot_date", "page", "pos"]
# Send order of title records across all message copies.
SEND_ORDER = ["message_ts", "partition", "offset", "pos"]
#: The title index as a layered table.
INDEX_BUCKETS = 16
TITLES = Table("titles", f"{ddl(TITLE_INDEX_FIELDS)}, bucket int", ("id",), ("bucket",))
DESCRIPTIVE = [c for c in TITLE_COLUMNS if c != "id" and c not in TITLE_METRICS]


def type_rank():
    return F.when(F.col("type") == "movie", F.lit(0)).otherwise(F.lit(1))


def fold_titles(rows: DataFrame, order=SNAPSHOT_ORDER) -> DataFrame:
    """One row per id: descriptive fields from the first row, metrics from the last."""
    rows = rows.withColumn("_type_rank", type_rank())
    return fold(rows, "id", order, DESCRIPTIVE, TITLE_METRICS).select(*TITLE_COLUMNS)


def snapshot_titles(messages: DataFrame) -> DataFrame:
    """Normalised title rows of the latest copy of every films page, ``_reject`` flagged."""
    return normalize.normalize_titles(latest_title_records(messages))


def films_winners_and_rejects(messages: DataFrame) -> DataFrame:
    """One decoding pass over the films topic: winning page copies and rejected messages."""
    return latest_copies_or_rejects(M.decode(messages.where(F.col("topic") == "films")).drop("envelope", "key"))


def title_index_table(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "title_index").select(*TITLE_COLUMNS)


def key_fold(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated title records collapsed to one row per id."""
    rows = records.kept(snapshot_titles(read_messages(spark, tables)))
    return fold_titles(rows)


def build_catalog(spark: SparkSession, tables: str, insert: str, label: str, out: str | None, strict: bool = False) -> DataFrame:
    """Load the latest films pages into the title index and write the new index.

    One decoding pass yields the winning page copies and the rejected messages,
    which are stored for the two outputs; record rejects are quarantined too,
    and the new index is written to the run folder and read back.
    """
    run = Run(spark, out, label, strict)
    both = run.write_and_read(films_winners_and_rejects(read_messages(spark, tables)), "decoded")
    run.quarantine(M.rejected(both), "messages")
    rows = normalize.normalize_titles(title_records_of(both.where(F.col("error").isNull())))
    run.quarantine(records.rejects(rows, "type", "snapshot_date", "page", "pos"), "records")
    new_index = upsert.upsert(
        title_index_table(spark, tables), fold_titles(records.kept(rows)), "id", TITLE_METRICS, TITLE_COLUMNS, insert
    )
    return run.write_and_read(new_index, "title_index")


def catalog_current(spark: SparkSession, tables: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """The title index after loading the latest copy of every films page."""
    return build_catalog(spark, tables, "full", "catalog_current", out, strict)


def catalog_current_metrics_only(spark: SparkSession, tables: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """As ``catalog_current``, but a new id is inserted with its metrics only."""
    return build_catalog(spark, tables, "metrics", "catalog_current_metrics_only", out, strict)


def sent_titles(messages: DataFrame) -> DataFrame:
    """Normalised title rows of every accepted films envelope, all copies, in send order columns."""
    env = accepted_envelopes(messages.where(F.col("topic") == "films")).where(F.col("type").isin(*TITLE_FEEDS))
    rows = explode_records(env.select("type", "snapshot_date", "page", "topic", "partition", "offset", "message_ts", "data"))
    return normalize.normalize_titles(records.bind_titles(rows))


def sent_once(spark: SparkSession, tables: str) -> DataFrame:
    """One row per id of all accepted films records, folded in send order."""
    return fold_titles(records.kept(sent_titles(read_messages(spark, tables))), order=SEND_ORDER)


def upsert_titles(index: LayeredTables, incoming: DataFrame) -> None:
    """Upsert ``incoming`` (one row per id) into a layered title index in one commit.

    Only the buckets of these ids are read, and only their rows are written.
    """
    incoming = index.stored(incoming.withColumn("bucket", bucket_of("id", INDEX_BUCKETS)))
    known = index.read(TITLES, among("bucket", incoming)).join(incoming.select("id"), "id", "left_semi")
    rows = upsert.upsert(known, incoming, "id", TITLE_METRICS, TITLE_COLUMNS, "full")
    index.add(TITLES, rows.withColumn("bucket", bucket_of("id", INDEX_BUCKETS)))
    index.commit()


def upsert_partial(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Apply every films-topic record to the title index in send order; new ids inserted whole.

    The index lies under the run folder in layers. A later run with the same ``out`` goes on from there.
    """
    index = LayeredTables(spark, Run(spark, out, "upsert_partial").path("title_index"))
    if not index.number:
        index.add(TITLES, title_index_table(spark, tables).withColumn("bucket", bucket_of("id", INDEX_BUCKETS)))
        index.commit()
    upsert_titles(index, sent_once(spark, tables))
    return index.read(TITLES).select(*TITLE_COLUMNS)


def upsert_metrics_only(spark: SparkSession, tables: str) -> DataFrame:
    """Apply every films-topic record in send order; new ids get only their metrics."""
    return upsert.upsert(title_index_table(spark, tables), sent_once(spark, tables), "id", TITLE_METRICS, TITLE_COLUMNS, "metrics")


def index_update_export(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """One bulk update request per incoming title id, also written as NDJSON text files."""
    run = Run(spark, out, "index_update_export")
    requests = export.update_requests(key_fold(spark, tables), TITLE_INDEX_NAME, "id", TITLE_METRICS, TITLE_COLUMNS)
    result = run.write_and_read(requests, "requests")
    export.write_bulk(result, run.path("bulk"))
    return result


def first_n(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    """The ``n`` documents of the title index with the smallest ids."""
    return upsert.first_n(title_index_table(spark, tables), "id", n)


def delete_by_keys(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    """The title index without the documents ``first_n`` returns."""
    return upsert.delete_first_n(title_index_table(spark, tables), "id", n)


def index_delete_export(spark: SparkSession, tables: str, n: int = 100, out: str | None = None) -> DataFrame:
    """One bulk delete request per document that ``delete_by_keys`` removes, also written as NDJSON text files."""
    run = Run(spark, out, "index_delete_export")
    requests = export.delete_requests(first_n(spark, tables, n), TITLE_INDEX_NAME, "id")
    result = run.write_and_read(requests, "requests")
    export.delete_lines(result).write.mode("errorifexists").text(run.path("bulk"))
    return result

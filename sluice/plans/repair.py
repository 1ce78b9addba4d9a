"""Jobs that make good what earlier loads missed: thin index documents and pages that never reached a topic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.dates import utc_date
from sluice.operators import landing, records
from sluice.operators.envelopes import latest_copies
from sluice.plans import catalog, feeds, files, rankings
from sluice.plans.run import Run
from sluice.plans.topics import accepted_envelopes, read_messages
from sluice.schemas import RANKING_METRICS
from sluice.sources import landing_files as LF
from sluice.sources.feed_presets import sweep_of

#: The best copy of a page is the greatest: of the latest sweep, then from a topic before a response before a file.
#: The names of these sources sort that way.
COPY_ORDER = ["sweep", "source", "captured_at", "number", "partition", "path"]
BACKFILL_COLUMNS = ["type", "snapshot_date", "page", "source", "captured_at", "record_count"]


def fill_incomplete(index: DataFrame, known: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Documents whose ``fields`` are all null take them from ``known`` (one row per key), if it has their key."""
    joined = index.join(known.select(key, F.struct(*fields).alias("_known")), key, "left")
    filled = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in fields]) & F.col("_known").isNotNull()
    return joined.select(*[F.when(filled, F.col(f"_known.{c}")).otherwise(F.col(c)).alias(c) if c in fields else c for c in index.columns])


def index_repair(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The title index with the missing fields of documents that were inserted with their metrics only.

    Loads refresh metrics and never add other fields, so such documents stay thin until they are repaired. The
    ranking index is repaired the same way and written beside it.
    """
    run = Run(spark, out, "index_repair")
    teams = rankings.fold_rankings(records.kept(rankings.snapshot_rankings(read_messages(spark, tables))))
    named = [c for c in teams.columns if c != "nameCode" and c not in RANKING_METRICS]
    run.write(fill_incomplete(rankings.ranking_index_table(spark, tables), teams, "nameCode", named), "ranking_index")
    titles = fill_incomplete(catalog.title_index_table(spark, tables), catalog.key_fold(spark, tables), "id", catalog.DESCRIPTIVE)
    return run.write_and_read(titles, "title_index")


def page_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every accepted copy of a page, from the topics, saved responses and landed files, with its envelope."""
    page = ["type", "page", "record_count", "envelope"]
    nothing = {"number": F.lit(None).cast("long"), "partition": F.lit(None).cast("int"), "path": F.lit(None).cast("string")}

    def copies(rows: DataFrame, source: str, captured_at: str, **place: str) -> DataFrame:
        places = [F.col(place[c]).alias(c) if c in place else nothing[c].alias(c) for c in nothing]
        return rows.select(*page, F.lit(source).alias("source"), F.col(captured_at).alias("captured_at"), *places)

    sent = copies(accepted_envelopes(read_messages(spark, tables)), "topic", "message_ts", number="offset", partition="partition")
    saved = copies(feeds.accepted_envelopes(feeds.read_responses(spark, tables)), "response", "fetched_at", number="response_id")
    # A file with a copy suffix is an older state of the file without one.
    landed = files.envelope_files(files.read_files(spark, tables)).where(~F.col("name").rlike(LF.COPY_SUFFIX))
    rows = sent.unionByName(saved).unionByName(copies(landed, "file", "modified_at", path="path"))
    return rows.withColumns({"snapshot_date": utc_date(F.col("captured_at")), "sweep": sweep_of("captured_at")})


def landing_backfill(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Complete the landing table with pages that the topics lost; tells where the copy of each page comes from.

    Only the best copy of each feed, day and page is landed. A later run with the same ``out`` adds what is new or better.
    """
    best = latest_copies(page_copies(spark, tables), order=COPY_ORDER)
    source_id = F.concat_ws("/", "source", "type", "partition", "number", "path")
    best = Run(spark, None, "landing_backfill_copies").write_and_read(best.withColumn("source_id", source_id), "copies")
    table = landing.append(spark, best, Run(spark, out, "landing_backfill").path("landing"), ["source_id"])
    return landing.landed_view(table, COPY_ORDER).select(*BACKFILL_COLUMNS)

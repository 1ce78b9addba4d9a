"""The current-state team ranking index, keyed by ``nameCode``.

A known team keeps its name and type and refreshes its five metric columns
from its last row; a new team takes its name from its first row. Rows are
ordered by (snapshot_date, page, pos) of the latest copy of each page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.operators import export, normalize, records, upsert
from sluice.operators.envelopes import explode_records, latest_copies_or_rejects
from sluice.operators.fold import fold
from sluice.plans.run import Run
from sluice.plans.topics import accepted_envelopes, latest_envelopes, read_messages
from sluice.schemas import DEFAULT_EMPTY_TEXT, RANKING_COLUMNS, RANKING_INDEX_NAME, RANKING_METRICS
from sluice.sources import messages as M
from sluice.sources.tables import read_table

RANKING_ORDER = ["snapshot_date", "page", "pos"]


def checked_rankings(rows: DataFrame) -> DataFrame:
    """Bind ranking rows, flag unusable ones in ``_reject`` and turn an empty name into N/A."""
    return normalize.replace_empty(records.bind_rankings(rows), ["name"], DEFAULT_EMPTY_TEXT)


def ranking_rows_of(winners: DataFrame) -> DataFrame:
    """Checked ranking rows of winning page copies."""
    env = winners.where(F.col("type") == "sport_ranking")
    rows = explode_records(env.select("type", "snapshot_date", "page", "topic", "partition", "offset", "data"))
    return checked_rankings(rows)


def snapshot_rankings(messages: DataFrame) -> DataFrame:
    """Checked ranking rows of the latest copy of every sports page."""
    return ranking_rows_of(latest_envelopes(messages.where(F.col("topic") == "sports"), types=["sport_ranking"]))


def fold_rankings(rows: DataFrame, order=RANKING_ORDER) -> DataFrame:
    """One row per nameCode: name from its first row, metrics from its last."""
    out = fold(rows, "nameCode", order, ["name"], RANKING_METRICS)
    return out.withColumn("type", F.lit("sport_ranking")).select(*RANKING_COLUMNS)


def ranking_index_table(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "ranking_index").select(*RANKING_COLUMNS)


def apply_rankings(target: DataFrame, folded: DataFrame) -> DataFrame:
    return upsert.upsert(target, folded, "nameCode", RANKING_METRICS, RANKING_COLUMNS, "full")


def ranking_current(spark: SparkSession, tables: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """The team ranking index after loading the latest copy of every sports page."""
    run = Run(spark, out, "ranking_current", strict)
    sports = read_messages(spark, tables, "sports")
    both = run.write_and_read(latest_copies_or_rejects(M.decode(sports).drop("envelope", "key")), "decoded")
    run.quarantine(M.rejected(both), "messages")
    rows = ranking_rows_of(both.where(F.col("error").isNull()))
    run.quarantine(records.rejects(rows, "type", "snapshot_date", "page", "pos"), "rows")
    new_index = apply_rankings(ranking_index_table(spark, tables), fold_rankings(records.kept(rows)))
    return run.write_and_read(new_index, "ranking_index")


def ranking_update_export(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """One bulk update request per incoming team, also written as NDJSON text files."""
    run = Run(spark, out, "ranking_update_export")
    folded = fold_rankings(records.kept(snapshot_rankings(read_messages(spark, tables))))
    requests = export.update_requests(
        folded, RANKING_INDEX_NAME, "nameCode", RANKING_METRICS, ["name", "nameCode", "type", *RANKING_METRICS]
    )
    result = run.write_and_read(requests, "requests")
    export.write_bulk(result, run.path("bulk"))
    return result


def ranking_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Point growth recomputed from current and previous points for every sent ranking row."""
    env = accepted_envelopes(read_messages(spark, tables, "sports")).where(F.col("type") == "sport_ranking")
    rows = explode_records(env.select("topic", "partition", "offset", "data"))
    rec = F.col("record")
    cur = J.field(rec, "$.current_points", "double")
    prev = J.field(rec, "$.previous_points", "double")
    return rows.select(
        "topic", "partition", "offset", "pos",
        J.field(rec, "$.nameCode", "string").alias("nameCode"),
        (cur - prev).alias("growth_point"),
    ).where(F.col("nameCode").isNotNull()).dropDuplicates(["topic", "partition", "offset", "pos"])


def ranking_daily_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Each team's ranking as of each day, from the row with the greatest (page, pos) that day."""
    rows = records.kept(snapshot_rankings(read_messages(spark, tables)))
    last = F.max_by(
        F.struct("name", "current_ranking", "current_points", "growth_point"), F.struct("page", "pos")
    )
    return (
        rows.groupBy("nameCode", "snapshot_date")
        .agg(last.alias("_l"), F.count(F.lit(1)).cast("int").alias("appearances"))
        .select("nameCode", "snapshot_date", "_l.*", "appearances")
    )

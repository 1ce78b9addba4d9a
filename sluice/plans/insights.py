"""Analyses of the landed snapshots: daily figures, key clashes, drift and volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.operators import normalize, records
from sluice.plans.run import Run
from sluice.plans.topics import exploded, latest_envelopes, latest_title_records, read_messages
from sluice.schemas import TITLE_FEEDS

# Descriptive fields compared across snapshots, per feed.
DRIFT_FIELDS = {
    "movie": ["title", "original_title", "release_date", "overview", "original_language"],
    "tvseries": ["name", "original_name", "first_air_date", "overview", "original_language"],
}


def title_daily_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Each title's popularity and votes as of each day (films and series kept apart)."""
    rows = records.kept(latest_title_records(read_messages(spark, tables)))
    last = F.max_by(F.struct("popularity", "vote_average", "vote_count"), F.struct("page", "pos"))
    return (
        rows.groupBy("type", "id", "snapshot_date")
        .agg(last.alias("_l"), F.count(F.lit(1)).cast("int").alias("appearances"))
        .select("type", "id", "snapshot_date", "_l.*", "appearances")
    )


def catalog_key_clashes(spark: SparkSession, tables: str) -> DataFrame:
    """Ids used by both a film and a series, which collide in the shared index key space."""
    rows = records.kept(latest_title_records(read_messages(spark, tables)))
    counts = rows.groupBy("id").agg(
        F.count_if(F.col("type") == "movie").alias("movie_rows"),
        F.count_if(F.col("type") == "tvseries").alias("tv_rows"),
    )
    return counts.where((F.col("movie_rows") > 0) & (F.col("tv_rows") > 0))


def title_field_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Titles whose descriptive fields change between snapshots (null counts as a value)."""
    rows = normalize.normalize_titles(records.kept(latest_title_records(read_messages(spark, tables))))

    def pairs(fields):
        return F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])

    per_type = F.when(F.col("type") == "movie", pairs(DRIFT_FIELDS["movie"])).when(
        F.col("type") == "tvseries", pairs(DRIFT_FIELDS["tvseries"])
    )
    long = rows.select("type", "id", F.inline(per_type))
    # Distinct values first (reduced map-side), then a count per field: no group is held whole.
    distinct_values = long.distinct()
    counted = distinct_values.groupBy("type", "id", "field").agg(F.count(F.lit(1)).cast("int").alias("value_count"))
    return counted.where(F.col("value_count") > 1)


def feed_volume_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Landed pages, records and distinct keys per feed and day, in one aggregate.

    Each kept envelope is exploded (an empty one keeps a single row with no
    record), so pages, records and distinct keys come from one pass.
    """
    env = latest_envelopes(read_messages(spark, tables)).select("type", "snapshot_date", "data")
    rows = env.select("type", "snapshot_date", F.posexplode_outer("data").alias("pos", "record"))
    rec = F.col("record")
    key = (
        F.when(F.col("type").isin(*TITLE_FEEDS), J.integer(rec, "$.id").cast("string"))
        .otherwise(J.field(rec, "$.nameCode", "string"))
    )
    keyed = rows.select("type", "snapshot_date", "pos", key.alias("k"))
    return keyed.groupBy("type", "snapshot_date").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("pages"),
        F.count("pos").alias("records"),
        F.count_distinct("k").alias("distinct_keys"),
    )


def distinct_titles_approx(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct title ids per feed over all films messages (HyperLogLog++).

    ``rsd`` 0.01 keeps 16,384 registers per feed (about 12 KB) and puts a 5%
    error five standard errors away; at 0.02 small counts can already miss
    by two when a few ids share a register.
    """
    rows = exploded(spark, tables, "films").where(F.col("type").isin(*TITLE_FEEDS))
    ids = rows.select("type", J.integer(F.col("record"), "$.id").alias("id"))
    return ids.groupBy("type").agg(F.approx_count_distinct("id", rsd).cast("double").alias("approx_ids"))


def index_load_changes(spark: SparkSession, tables: str) -> DataFrame:
    """What loading the latest films pages does to each title id of the index.

    ``action`` is ``insert`` (a new id), ``refresh`` (a known id whose metrics
    are replaced) or ``keep`` (a known id without incoming rows), with the
    popularity and vote count before and after the load.
    """
    from sluice.plans.catalog import fold_titles, snapshot_titles, title_index_table

    before = title_index_table(spark, tables).select(
        "id", F.col("popularity").alias("old_popularity"), F.col("vote_count").alias("old_vote_count"), F.lit(True).alias("_t")
    )
    incoming = fold_titles(records.kept(snapshot_titles(read_messages(spark, tables)))).select(
        "id", F.col("popularity").alias("new_popularity"), F.col("vote_count").alias("new_vote_count"), F.lit(True).alias("_s")
    )
    j = before.join(incoming, "id", "full_outer")
    in_t, in_s = F.coalesce("_t", F.lit(False)), F.coalesce("_s", F.lit(False))
    action = F.when(~in_t, F.lit("insert")).when(in_s, F.lit("refresh")).otherwise(F.lit("keep"))
    return j.select(
        "id", action.alias("action"), "old_popularity",
        F.when(in_s, F.col("new_popularity")).otherwise(F.col("old_popularity")).alias("new_popularity"),
        "old_vote_count",
        F.when(in_s, F.col("new_vote_count")).otherwise(F.col("old_vote_count")).alias("new_vote_count"),
    )


def title_popularity_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Day-over-day popularity change of each title, from its daily snapshots.

    The window is partitioned by title and holds one row per day the title
    was seen, so its size is bounded by the number of days, not by traffic.
    """
    from pyspark.sql import Window

    daily = title_daily_snapshot(spark, tables).select("type", "id", "snapshot_date", "popularity")
    w = Window.partitionBy("type", "id").orderBy("snapshot_date")
    prev = F.lag("popularity").over(w)
    prev_day = F.lag("snapshot_date").over(w)
    return daily.select(
        "type", "id", "snapshot_date", "popularity",
        prev_day.alias("previous_date"), prev.alias("previous_popularity"),
        (F.col("popularity") - prev).alias("change"),
    )


def page_copy_drift(spark: SparkSession, tables: str) -> DataFrame:
    """How much a page changes between its first and last copy of a day.

    One row per (type, snapshot_date, page) with accepted copies: ``copies``,
    and the distinct keys (title id or team code) that the last copy adds
    (``keys_added``) or no longer holds (``keys_dropped``) against the first
    copy, by send order (timestamp, offset, partition). One aggregate per page,
    computed partially before the shuffle.
    """
    from sluice.sources import messages as M

    env = M.accepted(M.decode(read_messages(spark, tables)))
    keyed = env.select(
        "type", "snapshot_date", "page", "message_ts", "topic", "offset", "partition",
        F.array_distinct(F.filter(F.transform("data", lambda r: key_of(r, F.col("type"))), lambda k: k.isNotNull())).alias("keys"),
    ).dropDuplicates(M.MESSAGE_KEY)
    order = F.struct("message_ts", "offset", "partition")
    per_page = keyed.groupBy("type", "snapshot_date", "page").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("keys", order).alias("_first"),
        F.max_by("keys", order).alias("_last"),
    )
    return per_page.select(
        "type", "snapshot_date", "page", "copies",
        F.size(F.array_except("_last", "_first")).alias("keys_added"),
        F.size(F.array_except("_first", "_last")).alias("keys_dropped"),
    )


def key_of(record, feed_type):
    """The key of a record: its title id (as text) or its team code."""
    return F.when(feed_type.isin(*TITLE_FEEDS), J.integer(record, "$.id").cast("string")).otherwise(
        J.field(record, "$.nameCode", "string")
    )


def ranking_movers(spark: SparkSession, tables: str) -> DataFrame:
    """Each team's ranking change against the previous day it was ranked.

    ``rank_change`` is previous minus current ranking (positive: moved up) and
    ``points_change`` current minus previous points; a team's first day has no
    row. The window holds one row per team and day.
    """
    from pyspark.sql import Window

    from sluice.plans.rankings import ranking_daily_snapshot

    daily = ranking_daily_snapshot(spark, tables).select("nameCode", "snapshot_date", "current_ranking", "current_points")
    w = Window.partitionBy("nameCode").orderBy("snapshot_date")
    with_prev = daily.select(
        "*",
        F.lag("snapshot_date").over(w).alias("previous_date"),
        F.lag("current_ranking").over(w).alias("previous_ranking"),
        F.lag("current_points").over(w).alias("previous_points"),
    )
    return with_prev.where(F.col("previous_date").isNotNull()).select(
        "nameCode", "snapshot_date", "current_ranking", "previous_date", "previous_ranking",
        (F.col("previous_ranking") - F.col("current_ranking")).alias("rank_change"),
        (F.col("current_points") - F.col("previous_points")).alias("points_change"),
    )


def index_orphans(spark: SparkSession, tables: str, days: int = 7, out: str | None = None) -> DataFrame:
    """Index documents whose key has not been in any latest page copy for ``days`` days.

    The cut-off is counted back from the newest snapshot day in the topics.
    ``last_seen`` is the key's newest snapshot day, null when never seen.
    """
    from sluice.plans.catalog import title_index_table
    from sluice.plans.rankings import ranking_index_table, ranking_rows_of
    from sluice.plans.topics import title_records_of

    run = Run(spark, out, "index_orphans")
    winners = run.write_and_read(latest_envelopes(read_messages(spark, tables)), "decoded")
    titles = records.kept(title_records_of(winners.where(F.col("topic") == "films"))).groupBy(
        F.col("id").cast("string").alias("key")
    ).agg(F.max("snapshot_date").alias("last_seen"))
    teams = records.kept(ranking_rows_of(winners.where(F.col("topic") == "sports"))).groupBy(
        F.col("nameCode").alias("key")
    ).agg(F.max("snapshot_date").alias("last_seen"))
    newest = winners.agg(F.max("snapshot_date").alias("d")).first()["d"]
    if newest is None:
        cutoff = F.lit(None).cast("date")
    else:
        cutoff = F.date_sub(F.lit(newest), days)
    title_keys = title_index_table(spark, tables).select(F.lit("tmdb-index").alias("index"), F.col("id").cast("string").alias("key"))
    team_keys = ranking_index_table(spark, tables).select(F.lit("sport-ranking").alias("index"), F.col("nameCode").alias("key"))
    seen = title_keys.join(titles, "key", "left").unionByName(team_keys.join(teams, "key", "left"))
    orphans = seen.where(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff)).select("index", "key", "last_seen")
    return run.write_and_read(orphans, "orphans")

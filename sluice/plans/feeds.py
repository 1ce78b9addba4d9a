"""Jobs over saved feed responses: typed pages, envelopes, messages and landing.

``feed_responses`` stands for what the paged REST feeds returned; a live
fetcher (``sluice.sources.feed_source``) produces rows of the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.operators import landing, normalize, records, upsert
from sluice.operators.envelopes import topic_of, wrap
from sluice.plans.run import Run
from sluice.schemas import MOVIE_FIELDS, TITLE_COLUMNS, TITLE_FEEDS, TITLE_METRICS, TV_FIELDS
from sluice.sources import responses as R
from sluice.sources.feed_presets import FEED_HEADERS, FEED_OPTIONS
from sluice.sources.tables import read_table

RESPONSE_ORDER = ["fetched_at", "response_id"]
FLAT_RANKING_COLUMNS = [
    "response_id", "page", "pos", "name", "nameCode",
    "current_ranking", "current_points", "previous_ranking", "previous_points",
]
LANDED_COLUMNS = ["type", "topic", "snapshot_date", "page", "response_id", "fetched_at", "record_count"]


def read_responses(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "feed_responses")


def response_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Feed responses that ingestion must reject, with the first reason that applies."""
    return R.rejected(R.decode(read_responses(spark, tables)))


def response_unwrap(spark: SparkSession, tables: str, last_page: int = 5) -> DataFrame:
    """Results and server page of each readable film or series response; flags the last page."""
    dec = R.decode(read_responses(spark, tables))
    ok = dec.where(F.col("feed").isin(*TITLE_FEEDS) & (F.col("http_status") == 200) & F.col("is_object"))
    return ok.select(
        "response_id", "feed", F.col("body_page").alias("page"),
        F.coalesce(F.col("body_page") == F.lit(last_page), F.lit(False)).alias("is_last"),
        F.size("results").alias("record_count"),
    ).withColumn("record_count", F.when(F.col("record_count") >= 0, F.col("record_count")))


def topic_route(spark: SparkSession, tables: str) -> DataFrame:
    """The topic each response's feed is published to (null for an unknown feed)."""
    return read_responses(spark, tables).select("response_id", "feed", topic_of(F.col("feed")).alias("topic"))


def feed_requests(spark: SparkSession, tables: str) -> DataFrame:
    """The request that fetches each known page of the feeds again: its address and the names of its headers."""
    pages = read_responses(spark, tables).where(F.col("feed").isin(*FEED_OPTIONS)).select("feed", F.col("requested_page").alias("page")).distinct()
    url = F.create_map(*[F.lit(x) for feed, options in FEED_OPTIONS.items() for x in (feed, options["url"])])
    headers = F.create_map(*[x for feed, names in FEED_HEADERS.items() for x in (F.lit(feed), F.array(*map(F.lit, names)))])
    return pages.select("feed", "page", F.replace(url[F.col("feed")], F.lit("{page}"), F.col("page").cast("string")).alias("url"), headers[F.col("feed")].alias("headers"))


def feed_pages(responses: DataFrame, feed: str, decoded: DataFrame | None = None) -> DataFrame:
    """Typed rows of one film or series feed, ``_reject`` flagging elements that cannot be keyed."""
    fields = MOVIE_FIELDS if feed == "movie" else TV_FIELDS
    dec = decoded if decoded is not None else R.decode(responses.where(F.col("feed") == feed))
    acc = R.accepted(dec).where(F.col("feed") == feed)
    rows = acc.select("response_id", F.col("page"), F.posexplode("results").alias("pos", "record"))
    rec = F.col("record")
    bound = rows.select("response_id", "page", "pos", *J.bind(rec, fields), J.is_object(rec).alias("_obj"))
    reason = F.when(~F.col("_obj"), F.lit("not_object")).when(F.col("id").isNull(), F.lit("null_id"))
    return bound.withColumn("_reject", reason).drop("_obj")


def _pages_job(spark: SparkSession, tables: str, feed: str, out: str | None) -> DataFrame:
    run = Run(spark, out, f"feed_{feed}_pages")
    responses = read_responses(spark, tables).where(F.col("feed") == feed)
    dec = run.write_and_read(R.decode(responses), "decoded")
    run.quarantine(R.rejected(dec), "responses")
    rows = feed_pages(responses, feed, dec)
    run.quarantine(records.rejects(rows, "response_id", "pos"), "records")
    result = run.write_and_read(records.kept(rows), f"{feed}_rows")
    return result


def feed_movie_pages(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Saved now-playing film pages as typed film rows, one per record."""
    return _pages_job(spark, tables, "movie", out)


def feed_tv_pages(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Saved airing-today series pages as typed series rows, one per record."""
    return _pages_job(spark, tables, "tvseries", out)


def wrap_pages(rows: DataFrame, feed: str) -> DataFrame:
    """Typed rows of one feed (``response_id, page, pos`` and record fields) as envelopes.

    ``data`` holds the records (as structs) in ``pos`` order; a response's
    records form one bounded group, the page it came from.
    """
    fields = [c for c in rows.columns if c not in ("response_id", "page", "pos")]
    flat = rows.select("response_id", "page", "pos", F.struct(*fields).alias("record"))
    return wrap(flat, ["response_id"], "pos", "record", {"type": F.lit(feed), "page": F.col("page")})


def envelope_wrap(spark: SparkSession, tables: str) -> DataFrame:
    """Flat film and series rows gathered back into one envelope per response."""
    responses = read_responses(spark, tables)
    out = None
    for feed in TITLE_FEEDS:
        env = wrap_pages(records.kept(feed_pages(responses, feed)), feed)
        env = env.select(
            "response_id", "type", "page",
            F.transform("data", lambda r: r["id"]).alias("record_ids"), F.size("data").alias("record_count"),
        )
        out = env if out is None else out.unionByName(env)
    return out


def ranking_guard(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each ranking response carries a rankings list and may yield team rows."""
    dec = R.decode(read_responses(spark, tables).where(F.col("feed") == "sport_ranking"))
    passes = F.coalesce((F.col("http_status") == 200) & F.col("is_object") & F.col("rankings").isNotNull(), F.lit(False))
    return dec.select("response_id", passes.alias("passes"), F.when(passes, F.size("rankings")).alias("item_count"))


def _ranking_items(spark: SparkSession, tables: str, run: Run) -> DataFrame:
    responses = read_responses(spark, tables).where(F.col("feed") == "sport_ranking")
    dec = run.write_and_read(R.decode(responses), "decoded")
    run.quarantine(R.rejected(dec), "responses")
    items = R.ranking_items(R.accepted(dec))
    run.quarantine(records.rejects(items, "response_id", "pos"), "items")
    result = run.write_and_read(records.kept(items), "ranking_rows")
    return result


def ranking_flatten(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Nested ranking items of saved responses flattened to one row per team."""
    items = _ranking_items(spark, tables, Run(spark, out, "ranking_flatten"))
    return items.select(*FLAT_RANKING_COLUMNS)


def feed_ranking_snapshot(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Saved ranking responses as flat team rows with point growth."""
    items = _ranking_items(spark, tables, Run(spark, out, "feed_ranking_snapshot"))
    return items.select(*FLAT_RANKING_COLUMNS, "growth_point")


def all_envelopes(decoded: DataFrame) -> DataFrame:
    """Decoded responses as envelopes: type, topic, page, record_count, envelope text; null where ``error`` tells why not."""
    rows = R.with_ranking_rows(decoded)
    accepted = lambda value: F.when(F.col("error").isNull(), value)
    return rows.select(
        "response_id", "fetched_at", "snapshot_date", "feed", "http_status", accepted(F.col("feed")).alias("type"),
        accepted(topic_of(F.col("feed"))).alias("topic"), accepted(F.col("page")).alias("page"),
        accepted(R.record_count()).alias("record_count"), accepted(R.envelope_text(rows)).alias("envelope"), "error",
    )


def accepted_envelopes(responses: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    """Accepted responses as envelopes: type, topic, snapshot_date, page, record_count, envelope text."""
    rows = all_envelopes(R.accepted(decoded if decoded is not None else R.decode(responses)).withColumn("error", F.lit(None).cast("string")))
    return rows.drop("feed", "http_status", "error")


def messages(responses: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    """One keyed message per accepted response: topic, key and value bytes (Kafka's sink columns)."""
    env = accepted_envelopes(responses, decoded)
    return env.select(
        "response_id", "topic", F.encode(F.col("type"), "UTF-8").alias("key"), F.encode(F.col("envelope"), "UTF-8").alias("value"),
    )


def publish(messages_df: DataFrame, kafka_options: dict | None = None, path: str | None = None) -> None:
    """Write (topic, key, value) messages to Kafka, or to a Parquet topic table at ``path``."""
    out = messages_df.select("topic", "key", "value")
    if kafka_options:
        out.write.format("kafka").options(**kafka_options).save()
    elif path:
        messages_df.write.mode("append").partitionBy("topic").parquet(path)
    else:
        raise ValueError("give kafka_options or a path")


def json_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Keys and envelopes of accepted responses as UTF-8 JSON bytes, nulls kept."""
    return messages(read_responses(spark, tables)).select("response_id", "key", "value")


def published_view(published: DataFrame) -> DataFrame:
    """Published messages with their parsed headers."""
    v = J.parse(F.col("value").cast("string"), published.sparkSession)
    return published.select(
        "response_id", "topic", F.col("key").cast("string").alias("key"),
        J.field(v, "$.type", "string").alias("type"), J.strict_int(v, "$.page").alias("page"),
        F.size(J.array_at(v, "$.data")).alias("record_count"),
    )


def topic_publish(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Publish one keyed JSON message per accepted response; shows each with its parsed header."""
    run = Run(spark, out, "topic_publish")
    responses = read_responses(spark, tables)
    dec = run.write_and_read(R.decode(responses), "decoded")
    run.quarantine(R.rejected(dec), "responses")
    run.quarantine(records.rejects(R.ranking_items(R.accepted(dec)), "response_id", "pos"), "items")
    written = run.write_and_read(messages(responses, dec), "messages")
    return published_view(written)


def land_responses(spark: SparkSession, responses: DataFrame, landing_path: str, decoded: DataFrame | None = None) -> DataFrame:
    env = accepted_envelopes(responses, decoded)
    return landing.append(spark, env.select(*LANDED_COLUMNS, "envelope"), landing_path, ["response_id"])


def _land(spark: SparkSession, tables: str, run: Run) -> DataFrame:
    responses = read_responses(spark, tables)
    dec = run.write_and_read(R.decode(responses), "decoded")
    run.quarantine(R.rejected(dec), "responses")
    run.quarantine(records.rejects(R.ranking_items(R.accepted(dec)), "response_id", "pos"), "items")
    table = land_responses(spark, responses, run.path("landing"), dec)
    return landing.landed_view(table, RESPONSE_ORDER)


def feeds_to_landing(spark: SparkSession, tables: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """Land validated page envelopes; the latest copy per feed, day and page is chosen on read."""
    view = _land(spark, tables, Run(spark, out, "feeds_to_landing", strict))
    return view.select(*LANDED_COLUMNS)


def feeds_to_indexes(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Land saved responses, then load the title and ranking indexes from the landed pages.

    Writes the landing table, the new ranking index (side output) and the new
    title index under the run folder; returns the new title index.
    """
    from sluice.plans import catalog, rankings

    run = Run(spark, out, "feeds_to_indexes")
    view = _land(spark, tables, run).select("type", "snapshot_date", "page", "envelope")
    view = run.write_and_read(view, "landed_view")
    recs = landing.landed_records(view)

    titles = normalize.normalize_titles(records.bind_titles(recs.where(F.col("type").isin(*TITLE_FEEDS))))
    teams = rankings.checked_rankings(recs.where(F.col("type") == "sport_ranking"))
    record_key = ("type", "snapshot_date", "page", "pos")
    run.quarantine(records.rejects(titles, *record_key).unionByName(records.rejects(teams, *record_key)), "records")
    title_index = upsert.upsert(
        catalog.title_index_table(spark, tables), catalog.fold_titles(records.kept(titles)), "id", TITLE_METRICS, TITLE_COLUMNS, "full"
    )
    new_rankings = rankings.apply_rankings(
        rankings.ranking_index_table(spark, tables), rankings.fold_rankings(records.kept(teams))
    )
    run.write(new_rankings, "ranking_index")
    return run.write_and_read(title_index, "title_index")

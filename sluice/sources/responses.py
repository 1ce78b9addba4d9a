"""Saved feed responses: validation, unwrapping and ranking flattening.

A response row holds ``response_id, feed, requested_page, fetched_at,
http_status, body``. A response is accepted when the status is 200 and the
body is a JSON object with an array ``results`` and an integer ``page``
(film and series feeds) or an array ``rankings`` (the ranking feed, whose
page is the requested page). Rejections carry the first reason that applies:
``http_status``, ``not_json``, ``bad_shape``, ``no_page``.

Ranking items become flat rows with point growth; items lacking a team name,
a team code or a ranking are rejected on their own. Everything is done with
column expressions and higher-order functions inside each row, so no shuffle
is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.functions.dates import utc_date
from sluice.schemas import TITLE_FEEDS


def ranking_item(x: Column) -> Column:
    """A raw ranking item (variant) as a flat team row."""
    cur = J.field(x, "$.points", "double")
    prev = J.field(x, "$.previousPoints", "double")
    return F.struct(
        J.field(x, "$.team.name", "string").alias("name"),
        J.field(x, "$.team.nameCode", "string").alias("nameCode"),
        J.field(x, "$.ranking", "int").alias("current_ranking"),
        cur.alias("current_points"),
        J.field(x, "$.previousRanking", "int").alias("previous_ranking"),
        prev.alias("previous_points"),
        (cur - prev).alias("growth_point"),
    )


def ranking_row_ok(r: Column) -> Column:
    return r["name"].isNotNull() & r["nameCode"].isNotNull() & r["current_ranking"].isNotNull()


def decode(responses: DataFrame) -> DataFrame:
    """Every response with its parsed body and, for rejected ones, ``error``.

    Adds: snapshot_date (UTC day of fetched_at), is_object, results,
    rankings (array<variant>), body_page, page (the envelope page), error.
    """
    parsed = responses.select("*", J.parse(F.col("body"), responses.sparkSession).alias("_v"))
    v = F.col("_v")
    with_parts = parsed.select(
        "*",
        J.is_object(v).alias("is_object"),
        J.array_at(v, "$.results").alias("results"),
        J.array_at(v, "$.rankings").alias("rankings"),
        J.strict_int(v, "$.page").alias("body_page"),
    )
    titles = F.col("feed").isin(*TITLE_FEEDS)
    ranking = F.col("feed") == "sport_ranking"
    shape_ok = F.col("is_object") & (
        (titles & F.col("results").isNotNull()) | (ranking & F.col("rankings").isNotNull())
    )
    error = (
        F.when(F.col("http_status") != 200, F.lit("http_status"))
        .when(F.col("_v").isNull(), F.lit("not_json"))
        .when(~F.coalesce(shape_ok, F.lit(False)), F.lit("bad_shape"))
        .when(titles & F.col("body_page").isNull(), F.lit("no_page"))
    )
    page = F.when(ranking, F.col("requested_page")).otherwise(F.col("body_page"))
    return J.evaluate_once(with_parts.select(
        "response_id", "feed", "requested_page", "fetched_at", "http_status",
        utc_date(F.col("fetched_at")).alias("snapshot_date"),
        "is_object", "results", "rankings", "body_page",
        page.alias("page"), error.alias("error"),
    ))


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNull()).drop("error")


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNotNull()).select(
        "response_id", "feed", "http_status", F.col("error").alias("reason")
    )


def with_ranking_rows(acc: DataFrame) -> DataFrame:
    """Adds ``ranking_rows``: the flat, accepted team rows of a ranking response, in order."""
    flat = F.filter(F.transform("rankings", ranking_item), ranking_row_ok)
    return acc.withColumn("ranking_rows", F.when(F.col("feed") == "sport_ranking", flat))


def ranking_items(acc: DataFrame) -> DataFrame:
    """One row per ranking item of accepted ranking responses, with ``_reject`` for bad items."""
    rows = acc.where(F.col("feed") == "sport_ranking").select(
        "response_id", "page", "snapshot_date", "fetched_at", F.posexplode("rankings").alias("pos", "item")
    )
    flat = rows.select("response_id", "page", "snapshot_date", "fetched_at", "pos", ranking_item(F.col("item")).alias("r"))
    reason = (
        F.when(F.col("r.name").isNull(), F.lit("no_team_name"))
        .when(F.col("r.nameCode").isNull(), F.lit("no_team_code"))
        .when(F.col("r.current_ranking").isNull(), F.lit("no_ranking"))
    )
    return flat.select("response_id", "page", "snapshot_date", "fetched_at", "pos", "r.*", reason.alias("_reject"))


_KEEP_NULLS = {"ignoreNullFields": "false"}


def envelope_text(acc: DataFrame) -> Column:
    """The envelope ``{data, type, page}`` as JSON text, nulls written.

    Film and series data is the response's results unchanged; ranking data is
    the flat team rows. Expects ``with_ranking_rows`` to have run.
    """
    def envelope(data_col: str) -> Column:
        header = F.struct(F.col(data_col).alias("data"), F.col("feed").alias("type"), F.col("page").alias("page"))
        return F.to_json(header, _KEEP_NULLS)

    titles, ranks = envelope("results"), envelope("ranking_rows")
    return F.when(F.col("feed") == "sport_ranking", ranks).otherwise(titles)


def record_count() -> Column:
    return F.when(F.col("feed") == "sport_ranking", F.size("ranking_rows")).otherwise(F.size("results"))

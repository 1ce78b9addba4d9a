"""Day-to-day views of titles, genres and feeds, worked by hand on made-up messages."""

from __future__ import annotations

import datetime as dt

from sluice.plans import catalog, insights
from sluice.schemas import TITLE_COLUMNS
from sluice.sources.feed_presets import FEED_HEADERS, FEED_OPTIONS
from sluice.sources.feed_source import request_headers
from tests.helpers import envelope, message, messages_df, title, title_index_df, ts, write_tables


def _day(n: int) -> dt.date:
    return dt.date(2024, 9, n)


def _rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_deletes_and_kept_documents_make_up_the_index(spark, out_dir):
    index = title_index_df(spark, [tuple({"id": i}.get(c) for c in TITLE_COLUMNS) for i in (30, 4, 100)])
    write_tables(spark, out_dir, title_index=index)
    deleted = catalog.index_delete_export(spark, out_dir, n=2, out=f"{out_dir}/run")
    assert _rows(deleted, "index", "id") == [("tmdb-index", "30"), ("tmdb-index", "4")]
    assert [r["id"] for r in catalog.delete_by_keys(spark, out_dir, n=2).collect()] == [100]
    lines = sorted(r["value"] for r in spark.read.text(f"{out_dir}/run/bulk").collect())
    assert lines == ['{"delete":{"_index":"tmdb-index","_id":"30"}}', '{"delete":{"_index":"tmdb-index","_id":"4"}}']
    assert catalog.index_delete_export(spark, out_dir, n=0).count() == 0


def test_presets_send_the_headers_they_name(monkeypatch):
    monkeypatch.setenv("FEED_TOKEN", "made-up")  # not a real credential
    for feed, options in FEED_OPTIONS.items():
        assert sorted(request_headers(options | {"token_env": "FEED_TOKEN"}), key=str.lower) == sorted(FEED_HEADERS[feed], key=str.lower)
    assert request_headers(FEED_OPTIONS["sport_ranking"] | {"token_env": "FEED_TOKEN"})["x-rapidapi-key"] == "made-up"
    assert request_headers({}) == {"accept": "application/json"}


def _two_days(spark, out_dir):
    rows = [
        message(0, ts(1), envelope([title(1, popularity=2.0, vote_count=5), title(2)])),
        message(1, ts(1, 5), envelope([title(1, popularity=3.0, vote_count=6), title(3)])),
        message(2, ts(12), envelope([title(1, popularity=7.0, vote_count=8)])),
        message(3, ts(1), envelope([{"nameCode": "AAA", "name": "a", "current_ranking": 4, "current_points": 10.0}], "sport_ranking"), "sports"),
        message(4, ts(12), envelope([{"nameCode": "AAA", "name": "a", "current_ranking": 1, "current_points": 12.5}], "sport_ranking"), "sports"),
    ]
    known = [{"id": 1, "popularity": 1.0, "vote_count": 1}, {"id": 9, "popularity": 5.0, "vote_count": 2}]
    ranking = spark.createDataFrame(
        [("AAA", "a"), ("ZZZ", "z")], "nameCode string, name string"
    ).selectExpr("nameCode", "name", "int(1) current_ranking", "double(1) current_points", "int(1) previous_ranking",
                 "double(1) previous_points", "double(0) growth_point", "'sport_ranking' type")
    index = title_index_df(spark, [tuple(k.get(c) for c in TITLE_COLUMNS) for k in known])
    return write_tables(spark, out_dir, topic_messages=messages_df(spark, rows), title_index=index, ranking_index=ranking)


def test_load_changes_trends_copies_movers_and_orphans(spark, out_dir):
    tables = _two_days(spark, out_dir)
    changes = _rows(insights.index_load_changes(spark, tables), "id", "action", "old_popularity", "new_popularity", "new_vote_count")
    assert changes == [(1, "refresh", 1.0, 7.0, 8), (3, "insert", None, 1.0, 1), (9, "keep", 5.0, 5.0, 2)]
    trend = _rows(insights.title_popularity_trend(spark, tables), "id", "snapshot_date", "previous_date", "change")
    assert trend == [(1, _day(1), None, None), (1, _day(12), _day(1), 4.0), (3, _day(1), None, None)]
    copies = _rows(insights.page_copy_drift(spark, tables).where("type = 'movie'"), "snapshot_date", "copies", "keys_added", "keys_dropped")
    assert copies == [(_day(1), 2, 1, 1), (_day(12), 1, 0, 0)]
    movers = _rows(insights.ranking_movers(spark, tables), "nameCode", "snapshot_date", "rank_change", "points_change")
    assert movers == [("AAA", _day(12), 3, 2.5)]
    orphans = _rows(insights.index_orphans(spark, tables), "index", "key", "last_seen")
    assert orphans == [("sport-ranking", "ZZZ", None), ("tmdb-index", "9", None)]

"""Envelope acceptance, latest copies, explode and wrap on small built inputs."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from sluice.jobs import JOBS
from tests.helpers import envelope, message, messages_df, title, title_index_df, ts, write_tables


def _run(spark, out_dir, rows, job, index_rows=()):
    folder = write_tables(
        spark, os.path.join(out_dir, "tables"), topic_messages=messages_df(spark, rows), title_index=title_index_df(spark, index_rows)
    )
    return JOBS[job](spark, folder)


def test_page_twice_in_a_day_keeps_the_later_copy(spark, out_dir):
    rows = [
        message(0, ts(1, 6), envelope([title(1), title(2)])),
        message(1, ts(1, 12), envelope([title(2), title(3)])),
    ]
    got = _run(spark, out_dir, rows, "landing_titles")
    assert sorted(r["id"] for r in got.collect()) == [2, 3]


def test_same_page_on_two_days_keeps_both(spark, out_dir):
    rows = [message(0, ts(1, 6), envelope([title(1)])), message(1, ts(2, 6), envelope([title(2)]))]
    got = _run(spark, out_dir, rows, "latest_page").collect()
    assert len(got) == 2


def test_late_send_does_not_replace_newer_copy(spark, out_dir):
    # offset order and timestamp order disagree: the greatest timestamp wins
    rows = [message(0, ts(1, 12), envelope([title(9)])), message(1, ts(1, 6), envelope([title(8)]))]
    got = _run(spark, out_dir, rows, "latest_page").collect()
    assert [r["offset"] for r in got] == [0]


def test_empty_data_gives_no_rows_and_no_rejection(spark, out_dir):
    rows = [message(0, ts(1), envelope([]))]
    assert _run(spark, out_dir, rows, "envelope_explode").count() == 0
    assert _run(spark, out_dir, rows, "message_rejects").count() == 0


def test_bad_messages_are_rejected_with_a_reason(spark, out_dir):
    # deliberately broken messages, made up for this test
    rows = [
        message(0, ts(1), json.dumps({"data": None, "type": "movie", "page": None}).encode()),
        message(1, ts(1), envelope([title(1)])[:-7]),
        message(2, ts(1), None),
        message(3, ts(1), b"\xff\xfe{}"),
        message(4, ts(1), json.dumps({"data": [], "type": "movie", "page": "1"}).encode()),
        message(5, ts(1), json.dumps([{"data": []}]).encode()),
        message(6, ts(1), envelope([], "music")),
        message(7, ts(1), envelope([], page=1.5)),
        message(8, ts(1), envelope([]), key=None),
    ]
    got = {r["offset"]: r["reason"] for r in _run(spark, out_dir, rows, "message_rejects").collect()}
    assert got == {0: "bad_envelope", 1: "not_json", 2: "null_value", 3: "not_utf8", 4: "bad_envelope",
                   5: "bad_envelope", 6: "bad_envelope", 7: "bad_envelope"}


def test_copies_of_one_message_count_once(spark, out_dir):
    row = message(0, ts(1), envelope([title(1)]))
    got = _run(spark, out_dir, [row, row], "landing_write")
    assert got.count() == 1


def test_record_type_field_is_replaced_by_envelope_type(spark, out_dir):
    rows = [message(0, ts(1), envelope([title(1, type="tvseries", media_type="x")], "movie"))]
    got = _run(spark, out_dir, rows, "envelope_explode").collect()
    assert [(r["type"], r["id"]) for r in got] == [("movie", 1)]


def test_non_ascii_survives(spark, out_dir):
    rows = [message(0, ts(1), envelope([title(1, title="ヺキフ café")]))]
    got = _run(spark, out_dir, rows, "catalog_union").collect()
    assert got[0]["title"] == "ヺキフ café"


def test_defaults_apply_only_to_exact_empty_strings(spark, out_dir):
    rec = title(1, overview="", release_date="", title=" ", poster_path=None, genre_ids=[])
    rows = [message(0, ts(1), envelope([rec]))]
    got = _run(spark, out_dir, rows, "landing_titles").collect()[0]
    assert got["overview"] == "N/A" and got["release_date"] == "2024-01-01"
    assert got["title"] == " " and got["poster_path"] is None and got["genre_ids"] == []


def test_landing_key_splits_back_from_the_right(spark, out_dir):
    rows = [message(0, ts(3, 23, 59), envelope([], "sport_ranking", 10), topic="sports")]
    name = _run(spark, out_dir, rows, "landing_key").collect()[0]["file_name"]
    assert name == "sport_ranking_2024-09-03_10.json"
    stem, date, page = name[: -len(".json")].rsplit("_", 2)
    assert (stem, date, page) == ("sport_ranking", "2024-09-03", "10")


def test_wrap_then_explode_gives_back_the_rows(spark, out_dir):
    from tests.helpers import responses_df

    body = json.dumps({"page": 2, "results": [title(5), title(6), title(5)]})
    folder = write_tables(spark, os.path.join(out_dir, "t"), feed_responses=responses_df(spark, [(1, "movie", 2, ts(1), 200, body)]))
    env = JOBS["envelope_wrap"](spark, folder).collect()
    assert [(r["response_id"], r["type"], r["page"], r["record_ids"], r["record_count"]) for r in env] == [(1, "movie", 2, [5, 6, 5], 3)]
    flat = JOBS["feed_movie_pages"](spark, folder).orderBy("pos").select("id").collect()
    assert [r["id"] for r in flat] == env[0]["record_ids"]


def test_wrap_then_explode_is_the_identity_on_records(spark, sf001):
    from sluice.operators import records
    from sluice.plans.feeds import feed_pages, read_responses, wrap_pages

    rows = records.kept(feed_pages(read_responses(spark, sf001), "tvseries"))
    env = wrap_pages(rows, "tvseries")
    back = env.select("response_id", "page", F.posexplode("data").alias("pos", "r")).select("response_id", "page", "pos", "r.*")
    assert sorted(back.collect()) == sorted(rows.select(*back.columns).collect())


def test_strict_run_fails_on_rejected_input(spark, sf001):
    import pytest

    from sluice.plans.catalog import catalog_current
    from sluice.plans.run import RejectedInput

    with pytest.raises(RejectedInput):
        catalog_current(spark, sf001, strict=True)


def test_winners_and_rejects_come_from_one_aggregate(spark):
    from sluice.operators.envelopes import latest_copies_or_rejects
    from sluice.sources import messages as M
    from tests.helpers import messages_df

    bad = b'{"data": [1'  # cut short on purpose for this test
    rows = [
        message(0, ts(1, 6), envelope([title(1)])),
        message(1, ts(1, 23), bad),
        message(1, ts(1, 23), bad),
        message(2, ts(1, 12), envelope([title(2)])),
    ]
    both = latest_copies_or_rejects(M.decode(messages_df(spark, rows))).collect()
    winners = [r for r in both if r["error"] is None]
    rejects = [r for r in both if r["error"] is not None]
    assert [(r["offset"], r["page"]) for r in winners] == [(2, 1)]
    assert [(r["offset"], r["error"]) for r in rejects] == [(1, "not_json")]

"""Ranking responses flattened to team rows, and the team index."""

from __future__ import annotations

import json
import os

from sluice.jobs import JOBS
from tests.helpers import responses_df, ts, write_tables


def item(code, rank, points=None, prev_points=None, prev_rank=None, name="Team"):
    team = {"name": name, "slug": "s", "national": False, "id": 1}
    if code is not None:
        team["nameCode"] = code
    it = {"team": team, "ranking": rank, "rowName": name, "id": 2}
    if points is not None:
        it["points"] = points
    if prev_points is not None:
        it["previousPoints"] = prev_points
    if prev_rank is not None:
        it["previousRanking"] = prev_rank
    return it


def test_ranking_items_flatten_with_growth(spark, out_dir):
    # teams, points and malformed bodies made up for this test
    body = json.dumps({"rankings": [
        item("AAA", 1, 1500.5, 1490.25, 1),
        item("BBB", 2, 1400.0, 1410.5, 3),
        item("CCC", 3, 1300.0, 1290.0),
        item("DDD", 4, 1200.0),
        item(None, 5, 1100.0, 1000.0, 5),
    ]})
    rows = [
        (1, "sport_ranking", 1, ts(1), 200, body),
        (2, "sport_ranking", 1, ts(2), 200, json.dumps({"rankings": []})),
        (3, "sport_ranking", 1, ts(3), 200, json.dumps({"other": 1})),
        (4, "sport_ranking", 1, ts(4), 200, json.dumps([item("EEE", 1, 1.0, 1.0, 1)])),
    ]
    folder = write_tables(spark, os.path.join(out_dir, "t"), feed_responses=responses_df(spark, rows))
    got = {r["nameCode"]: r for r in JOBS["feed_ranking_snapshot"](spark, folder).collect()}
    assert sorted(got) == ["AAA", "BBB", "CCC", "DDD"]
    assert abs(got["AAA"]["growth_point"] - 10.25) < 1e-9
    assert abs(got["BBB"]["growth_point"] + 10.5) < 1e-9
    assert got["CCC"]["previous_ranking"] is None and got["CCC"]["growth_point"] == 10.0
    assert got["DDD"]["growth_point"] is None
    guard = {r["response_id"]: (r["passes"], r["item_count"]) for r in JOBS["ranking_guard"](spark, folder).collect()}
    assert guard == {1: (True, 5), 2: (True, 0), 3: (False, None), 4: (False, None)}
    rejects = {r["response_id"]: r["reason"] for r in JOBS["response_rejects"](spark, folder).collect()}
    assert rejects == {3: "bad_shape", 4: "bad_shape"}

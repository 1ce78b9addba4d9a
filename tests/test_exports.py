"""Jobs whose output is JSON text, approximate or derived features, checked against
brute-force Python computations over the same tables."""

from __future__ import annotations

import json
import math
import os

from sluice.jobs import JOBS
from sluice.plans.text import TFIDF_WIDE
from tests.test_text import bucket, java_split_ws


def _row_dict(r):
    return {k: (list(v) if isinstance(v, (list, tuple)) else v) for k, v in r.asDict().items()}


def test_json_encode_parses_back_to_the_source(spark, sf001):
    encoded = {r["response_id"]: (bytes(r["key"]).decode(), json.loads(bytes(r["value"]).decode())) for r in JOBS["json_encode"](spark, sf001).collect()}
    saved = spark.read.parquet(os.path.join(sf001, "feed_responses.parquet")).collect()
    expected = {}
    for s in saved:
        try:
            body = json.loads(s["body"])
        except (TypeError, ValueError):
            continue
        if s["http_status"] != 200 or not isinstance(body, dict):
            continue
        if s["feed"] in ("movie", "tvseries") and isinstance(body.get("results"), list) and isinstance(body.get("page"), int):
            expected[s["response_id"]] = (s["feed"], {"data": body["results"], "type": s["feed"], "page": body["page"]})
        elif s["feed"] == "sport_ranking" and isinstance(body.get("rankings"), list):
            rows = []
            for it in body["rankings"]:
                team = it.get("team") or {}
                row = {"name": team.get("name"), "nameCode": team.get("nameCode"), "current_ranking": it.get("ranking"),
                       "current_points": it.get("points"), "previous_ranking": it.get("previousRanking"),
                       "previous_points": it.get("previousPoints")}
                cur, prev = row["current_points"], row["previous_points"]
                row["growth_point"] = None if cur is None or prev is None else cur - prev
                if row["name"] is not None and row["nameCode"] is not None and row["current_ranking"] is not None:
                    rows.append(row)
            expected[s["response_id"]] = (s["feed"], {"data": rows, "type": s["feed"], "page": s["requested_page"]})
    assert encoded == expected


def test_index_update_export_matches_key_fold(spark, sf001):
    folded = {r["id"]: _row_dict(r) for r in JOBS["key_fold"](spark, sf001).collect()}
    requests = JOBS["index_update_export"](spark, sf001).collect()
    assert len(requests) == len(folded)
    for r in requests:
        row = folded[int(r["id"])]
        assert r["index"] == "tmdb-index" and r["doc_as_upsert"] is True
        assert json.loads(r["doc"]) == {k: row[k] for k in ("popularity", "vote_average", "vote_count")}
        assert json.loads(r["upsert"]) == row


def test_ranking_update_export_matches_ranking_fold(spark, sf001):
    from sluice.operators import records
    from sluice.plans import rankings
    from sluice.plans.topics import read_messages

    folded = {r["nameCode"]: _row_dict(r) for r in rankings.fold_rankings(records.kept(rankings.snapshot_rankings(read_messages(spark, sf001)))).collect()}
    requests = JOBS["ranking_update_export"](spark, sf001).collect()
    assert sorted(r["id"] for r in requests) == sorted(folded)
    metrics = ("current_ranking", "current_points", "previous_ranking", "previous_points", "growth_point")
    for r in requests:
        row = folded[r["id"]]
        assert json.loads(r["doc"]) == {k: row[k] for k in metrics}
        assert json.loads(r["upsert"]) == {"name": row["name"], "nameCode": r["id"], "type": "sport_ranking", **{k: row[k] for k in metrics}}


def test_distinct_titles_approx_within_five_percent(spark, sf001):
    exact = {}
    for r in JOBS["envelope_explode"](spark, sf001).where("topic = 'films' AND id IS NOT NULL").collect():
        exact.setdefault(r["type"], set()).add(r["id"])
    approx = {r["type"]: r["approx_ids"] for r in JOBS["distinct_titles_approx"](spark, sf001).collect()}
    assert sorted(approx) == sorted(exact)
    for t, ids in exact.items():
        assert abs(approx[t] - len(ids)) <= 0.05 * len(ids)


def test_hashing_and_weights_match_brute_force(spark, sf001):
    posts = spark.read.parquet(os.path.join(sf001, "posts.parquet")).collect()
    docs = [java_split_ws((p["content"] or "").lower()) for p in posts]
    n = len(docs)
    counts = []
    for toks in docs:
        c = [0.0] * 20
        for t in toks:
            c[bucket(t, 20)] += 1
        counts.append(c)
    df = [sum(1 for c in counts if c[b]) for b in range(20)]
    idf = [math.log((n + 1) / (d + 1)) for d in df]
    want_raw = sorted((p["post_id"], tuple(c)) for p, c in zip(posts, counts))
    want_w = sorted((p["post_id"], tuple(round(x * idf[b], 6) for b, x in enumerate(c))) for p, c in zip(posts, counts))
    got_raw = sorted((r["post_id"], tuple(r["raw_features"])) for r in JOBS["hashing_tf"](spark, sf001).collect())
    got_w = sorted((r["post_id"], tuple(round(x, 6) for x in r["features"])) for r in JOBS["idf_weight"](spark, sf001).collect())
    assert got_raw == want_raw
    assert got_w == want_w
    assert TFIDF_WIDE == 262_144


def test_clean_text_features_use_the_cleaned_text(spark, sf001):
    cleaned = {(r["post_id"], r["cleaned_content"]) for r in JOBS["text_clean"](spark, sf001).collect()}
    words = {(r["post_id"], tuple(r["words"])) for r in JOBS["clean_text_features"](spark, sf001).collect()}
    want = {(pid, tuple(java_split_ws((c or "").lower()))) for pid, c in cleaned}
    assert words == want


def test_batch_summary_counts_every_message_once(spark, sf001):
    summary = JOBS["custom_batch_handler"](spark, sf001).collect()
    decoded = JOBS["json_decode"](spark, sf001).collect()
    assert sum(r["messages"] for r in summary) == len(decoded)
    assert sum(r["rejected"] for r in summary) == sum(1 for r in decoded if r["error"])

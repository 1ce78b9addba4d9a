"""Repairs of thin index documents and lost pages, on small made-up tables."""

from __future__ import annotations

from sluice.plans import repair
from sluice.schemas import RANKING_COLUMNS
from tests.helpers import envelope, message, messages_df, responses_df, title, title_index_df, ts, write_tables

FILES = "path string, content string, modified_at timestamp"


def _tables(spark, folder, messages, responses=(), files=()):
    return write_tables(
        spark, folder, topic_messages=messages_df(spark, messages), feed_responses=responses_df(spark, list(responses)),
        landed_files=spark.createDataFrame(list(files), FILES),
    )


def test_lost_pages_come_from_responses_then_files(spark, out_dir):
    body = '{"page": %d, "results": [{"id": 1}, {"id": 2}], "total_pages": 9, "total_results": 9}'
    one = envelope([title(1)]).decode()
    responses = [(n, "movie", page, ts(2, hour), 200, body % page) for n, page, hour in ((1, 1, 2), (2, 2, 2), (3, 4, 13))]
    files = [(f"/f/movie_2024-09-02_{page}{copy}.json", one.replace('"page": 1', f'"page": {page}'), ts(2, 3)) for page, copy in ((1, ""), (2, ""), (3, ""), (5, " (1)"))]
    messages = [message(1, ts(2, 1), envelope([title(1)])), message(2, ts(2, 1), envelope([], page=4))]
    tables, out = _tables(spark, f"{out_dir}/tables", messages, responses, files), f"{out_dir}/out"
    want = [(1, "topic", 1), (2, "response", 2), (3, "file", 1), (4, "response", 2)]
    for _ in range(2):
        got = repair.landing_backfill(spark, tables, out)
        assert sorted((r["page"], r["source"], r["record_count"]) for r in got.collect()) == want
        assert spark.read.parquet(f"{out}/landing").where("envelope is not null").count() == 4


def test_only_thin_documents_are_filled(spark, out_dir):
    columns = title_index_df(spark).columns
    document = lambda **fields: tuple(fields.get(c) for c in columns)
    index = [document(id=1, popularity=7.0), document(id=2, overview="kept"), document(id=3)]
    tables = _tables(spark, out_dir, [message(1, ts(2), envelope([title(1, title="A"), title(2, title="B")]))])
    team = {"name": "Made up", "nameCode": "MUP", "current_ranking": 3}
    sports = message(1, ts(2), envelope([team], "sport_ranking"), "sports", key=b"sport_ranking")
    messages_df(spark, [sports]).write.mode("append").parquet(f"{tables}/topic_messages.parquet")
    metrics = [c for c in RANKING_COLUMNS if c not in ("name", "nameCode", "type")]
    teams = spark.createDataFrame([("MUP",), ("ZZZ",)], "nameCode string").selectExpr(
        "nameCode", "cast(null as string) name", "cast(null as string) type", *(f"cast(5 as double) {c}" for c in metrics)
    )
    write_tables(spark, tables, title_index=title_index_df(spark, index), ranking_index=teams)
    for run in ("first", "second"):
        got = {r["id"]: r for r in repair.index_repair(spark, tables, f"{out_dir}/{run}").collect()}
        assert (got[1]["title"], got[1]["type"], got[1]["popularity"], got[1]["vote_count"]) == ("A", "movie", 7.0, None)
        assert (got[2]["title"], got[2]["overview"]) == (None, "kept") and got[3]["type"] is None and len(got) == 3
        ranked = {r["nameCode"]: (r["name"], r["type"], r[metrics[0]]) for r in spark.read.parquet(f"{out_dir}/{run}/ranking_index").collect()}
        assert ranked == {"MUP": ("Made up", "sport_ranking", 5.0), "ZZZ": (None, None, 5.0)}
        write_tables(spark, tables, title_index=spark.read.parquet(f"{out_dir}/{run}/title_index"))

"""Layered tables, and the jobs that keep their state in them: loads by bucket, by day and by sweep, and compaction."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sluice.jobs import JOBS
from sluice.operators import layers
from sluice.operators.layers import LayeredTables, Table
from sluice.plans import catalog, files
from sluice.sources.tables import read_table
from sluice.streaming import index_state as IS
from sluice.streaming import jobs as streaming
from sluice.streaming import landing as SL
from tests.helpers import MESSAGE_SCHEMA, envelope, message, responses_df, title, ts, write_tables

POINTS = Table("points", "id long, value long, part int", ("id",), ("part",))


def _points(spark, rows):
    return spark.createDataFrame(rows, "id long, value long").withColumn("part", F.col("id").cast("int") % 2)


def test_newest_rows_count_and_layers_are_merged(spark, out_dir):
    want = {}
    for n in range(20):
        tables = LayeredTables(spark, out_dir)
        want |= {n % 7: n, 100 + n: n}
        tables.add(POINTS, _points(spark, [(n % 7, n), (100 + n, n)]))
        assert LayeredTables(spark, out_dir).number == n  # nothing counts before the commit
        tables.commit(n)
    assert {r["id"]: r["value"] for r in LayeredTables(spark, out_dir).read(POINTS).collect()} == want
    assert [commits for _, commits in LayeredTables(spark, out_dir)._layers["points"]] == [layers.FAN] * 2 + [1] * 4


def test_a_reader_keeps_what_it_started_with(spark, out_dir):
    tables = LayeredTables(spark, out_dir)
    tables.add(POINTS, _points(spark, [(1, 1), (2, 2)]))
    tables.commit()
    before = LayeredTables(spark, out_dir).read(POINTS)
    tables.add(POINTS, _points(spark, [(3, 3)]), replace=True)
    tables.commit()
    assert sorted(r["id"] for r in before.collect()) == [1, 2]
    assert [r["id"] for r in LayeredTables(spark, out_dir).read(POINTS).collect()] == [3]


def _data_files(folder):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_an_upsert_writes_only_the_documents_it_touches(spark, sf001, out_dir):
    first = {r["id"]: r for r in JOBS["upsert_partial"](spark, sf001, out_dir).collect()}
    index = os.path.join(out_dir, "title_index")
    before = _data_files(f"{index}/titles")
    known = min(first)
    incoming = catalog.title_index_table(spark, sf001).limit(1).withColumns({"id": F.explode(F.array(F.lit(known), F.lit(-5).cast("long"))), "vote_count": F.lit(77).cast("long")})
    catalog.upsert_titles(LayeredTables(spark, index), incoming)
    after = _data_files(f"{index}/titles")
    assert {path: after[path] for path in before} == before
    written = spark.read.parquet(*[path for path in after if path not in before])
    assert sorted(r["id"] for r in written.select("id").collect()) == [-5, known]
    now = {r["id"]: r for r in LayeredTables(spark, index).read(catalog.TITLES).collect()}
    assert len(now) == len(first) + 1 and now[known]["vote_count"] == 77
    assert now[known]["title"] == first[known]["title"] and now[known]["name"] == first[known]["name"]


def test_daily_loads_read_each_file_once_and_equal_one_load(spark, sf001, out_dir):
    source = read_table(spark, sf001, "landed_files").where("modified_at < '2024-09-08'")
    write_tables(spark, out_dir, landed_files=source, title_index=read_table(spark, sf001, "title_index"))
    start, state = catalog.title_index_table(spark, sf001), os.path.join(out_dir, "index")
    middle = source.agg(F.percentile_approx("modified_at", 0.5)).first()[0]
    current = lambda: sorted(map(str, IS.current_index(spark, state, start, IS.TITLE_FILES).collect()))
    # A file of the first half holds other records at first, which must leave no trace.
    changing = source.where((F.col("modified_at") < middle) & F.col("path").contains("/movie_")).orderBy("path").first()
    made_up = envelope([title(-1, title="Made up"), title(-2, title="Made up")]).decode()
    old = source.where(F.col("modified_at") < middle).withColumn("content", F.when(F.col("path") == changing["path"], F.lit(made_up)).otherwise(F.col("content")))
    files.load_new_files(spark, old, start, state)
    assert any("Made up" in row for row in current())
    newer = source.withColumn("modified_at", F.when(F.col("path") == changing["path"], F.lit(middle)).otherwise(F.col("modified_at")))
    files.load_new_files(spark, newer, start, state)
    assert current() == sorted(map(str, JOBS["catalog_current_from_files"](spark, out_dir).collect()))
    loads = LayeredTables(spark, state).read(files.LOADS)
    assert loads.agg(F.max_by("documents", "load_date")).first()[0] == len(current())
    assert loads.count() >= 2
    number = LayeredTables(spark, state).number
    files.load_new_files(spark, newer, start, state)
    assert LayeredTables(spark, state).number == number


def test_days_of_new_files_are_decoded_together_and_leave_earlier_entries_unread(spark, sf001, out_dir, monkeypatch):
    # made-up files, one a day, of which the last changes afterwards
    day_file = lambda day, *ids: (f"landing/movie_2024-09-{day:02d}_1.json", envelope([title(i, title=f"Made up {day}") for i in ids]).decode(), ts(day))
    table = lambda *rows: spark.createDataFrame(rows, "path string, content string, modified_at timestamp")
    start, state = catalog.title_index_table(spark, sf001).limit(0), os.path.join(out_dir, "index")
    decoded, read = [], []
    check, read_newest = files.checked_files, LayeredTables.read
    monkeypatch.setattr(files, "checked_files", lambda *a: decoded.append(a) or check(*a))
    monkeypatch.setattr(LayeredTables, "read", lambda self, of, *a, **k: read.append(of.name) or read_newest(self, of, *a, **k))
    first = [day_file(1, 1, 2), day_file(2, 2, 3), day_file(3, 3, 4)]
    files.load_new_files(spark, table(*first), start, state)
    assert len(decoded) == 1 and "entries" not in read
    changed = (first[2][0], day_file(3, 4, 5)[1], ts(4))
    files.load_new_files(spark, table(*first[:2], changed), start, state)
    assert len(decoded) == 2 and read.count("entries") == 1
    loads = [tuple(r)[1:] for r in read_newest(LayeredTables(spark, state), files.LOADS).orderBy("load_date").select("load_date", "files", "rejected", "inserted", "refreshed", "documents").collect()]
    assert loads == [(1, 0, 2, 0, 2), (1, 0, 1, 1, 3), (1, 0, 1, 1, 4), (1, 0, 1, 1, 5)]
    index = {r["id"]: r["title"] for r in IS.current_index(spark, state, start, IS.TITLE_FILES).collect()}
    assert index == {1: "Made up 1", 2: "Made up 1", 3: "Made up 2", 4: "Made up 3", 5: "Made up 3"}


def test_each_sweep_is_a_batch_and_a_stop_loses_nothing(spark, out_dir, monkeypatch):
    rows = [(10 * day + page, "movie", page, ts(day), 200, "{}") for day in (1, 2, 3) for page in (1, 2)]
    write_tables(spark, out_dir, feed_responses=responses_df(spark, rows))
    polled, checkpoint = os.path.join(out_dir, "polled"), os.path.join(out_dir, "ck")
    delivered = lambda: [r["response_id"] for r in LayeredTables(spark, polled).rows(streaming.POLLED).orderBy("response_id").collect()]
    handler = streaming.batch_handler

    def stopping(path, apply):
        def handle(batch, batch_id):
            handler(path, apply)(batch, batch_id)
            raise RuntimeError("stopped after a sweep")

        return handle

    monkeypatch.setattr(streaming, "batch_handler", stopping)
    with pytest.raises(StreamingQueryException):
        streaming.poll(spark, out_dir, polled, checkpoint).processAllAvailable()
    assert delivered() == [11, 12]
    monkeypatch.setattr(streaming, "batch_handler", handler)
    query = streaming.poll(spark, out_dir, polled, checkpoint)
    query.processAllAvailable()
    query.stop()
    assert delivered() == [r[0] for r in rows]
    assert LayeredTables(spark, polled).number == 3


def test_compaction_keeps_the_latest_copies_and_all_rejects(spark, sf001, out_dir):
    SL.start_message_landing(streaming.table_stream(spark, sf001, "topic_messages"), f"{out_dir}/landing", f"{out_dir}/ck").awaitTermination()
    views = lambda: [sorted(map(str, view(spark, f"{out_dir}/landing").collect())) for view in (SL.landed_message_view, SL.rejected_messages)]
    before = views()
    first = SL.compact(spark, f"{out_dir}/landing").agg(F.sum("removed"), F.sum("kept")).first()
    assert first[0] > 0 and first[1] == len(before[0]) == SL.landed_messages(spark, f"{out_dir}/landing").count()
    assert views() == before
    assert SL.compact(spark, f"{out_dir}/landing").agg(F.sum("removed"), F.sum("removed_bytes")).first() == (0, 0)


def test_streams_of_a_fresh_session_read_repeated_keys_as_batch_jobs_do(spark, sf001, out_dir):
    fresh = spark.newSession()
    fresh.conf.set("spark.sql.shuffle.partitions", "4")
    repeated = envelope([title(7, title="Made up")]).replace(b'"page": 1', b'"page": 9, "page": 1')
    team = b'{"data": [{"name": "A", "nameCode": "AAA", "current_ranking": 1}], "type": "x", "type": "sport_ranking", "page": 1}'
    messages = fresh.createDataFrame([message(0, ts(1), repeated), message(1, ts(1), team, "sports", 0, b"sport_ranking")], MESSAGE_SCHEMA)
    responses = responses_df(fresh, [(1, "movie", 1, ts(1), 200, '{"page": 5, "page": 1, "results": [{"id": 7}]}')])
    tables = {name: read_table(fresh, sf001, name).limit(0) for name in ("title_index", "ranking_index")}
    write_tables(fresh, out_dir, topic_messages=messages, feed_responses=responses, **tables)
    assert fresh.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    got = {}
    for name in ("stream_land", "stream_feeds_to_landing", "stream_topic_publish", "stream_catalog_current", "stream_ranking_current", "custom_batch_handler"):
        session = fresh.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "4")
        got[name] = JOBS[name](session, out_dir).collect()
    assert {name: len(rows) for name, rows in got.items()} == {**dict.fromkeys(got, 1), "stream_land": 2, "custom_batch_handler": 2}
    assert all(r["rejected"] == 0 for r in got["custom_batch_handler"])

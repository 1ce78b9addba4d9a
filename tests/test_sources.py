"""Sources: landing folders, CSV round trips and the paged feed source."""

from __future__ import annotations

import json
import os
import pathlib
from types import SimpleNamespace

import pyarrow as pa

from sluice.plans import files as FJ
from sluice.sources import feed_source, landing_files
from sluice.sources.csv_posts import read_labelled_csv, write_labelled_csv
from tests.helpers import write_tables


def test_scan_folder_reads_indented_envelopes(spark, out_dir):
    root = pathlib.Path(out_dir, "landing", "c000")
    root.mkdir(parents=True)
    env = {"data": [{"id": 1, "title": "x"}], "type": "movie", "page": 1}
    (root / "movie_2024-01-02_1.json").write_text(json.dumps(env, indent=4))
    (root / "sport_ranking_2024-01-02_10.json").write_text(json.dumps({"data": [], "type": "sport_ranking", "page": 10}, indent=4))
    (root / "tvseries_2024-01-02_None.json").write_text(json.dumps({"data": None, "type": "tvseries", "page": None}, indent=4))
    (root / "movie_2024-01-03_1 (1).json").write_text(json.dumps(env, indent=4))
    files = landing_files.scan_folder(spark, str(pathlib.Path(out_dir, "landing")))
    folder = write_tables(spark, os.path.join(out_dir, "t"), landed_files=files)
    scanned = {os.path.basename(r["path"]): (r["type"], r["page"], str(r["snapshot_date"])) for r in FJ.landing_scan(spark, folder).collect()}
    assert scanned["movie_2024-01-02_1.json"] == ("movie", 1, "2024-01-02")
    assert scanned["sport_ranking_2024-01-02_10.json"] == ("sport_ranking", 10, "2024-01-02")
    assert "tvseries_2024-01-02_None.json" not in scanned
    picked = {os.path.basename(r["path"]): (r["page"],) for r in FJ.landing_select(spark, folder, "sport_ranking").collect()}
    assert picked == {"sport_ranking_2024-01-02_10.json": (10,)}
    assert FJ.landing_select(spark, folder, "music").count() == 0
    landed = FJ.files_to_landing(spark, folder).collect()
    assert sorted((r["type"], str(r["snapshot_date"]), r["page"]) for r in landed) == [
        ("movie", "2024-01-02", 1), ("movie", "2024-01-03", 1), ("sport_ranking", "2024-01-02", 10)]


def test_csv_round_trip_keeps_odd_text(spark, out_dir):
    # made-up posts with the awkward characters a CSV must survive
    rows = [(1, None, "pos"), (2, "", None), (3, " ", ""), (4, 'a,"b"', "x"), (5, "x\ny\r\nz", "y"),
            (6, "\t lead ", "z"), (7, '""', '"'), (8, "back\\slash", "w"), (9, "ヺ 😀", "n"), (9, "ヺ 😀", "n")]
    df = spark.createDataFrame(rows, "post_id bigint, content string, sentiment string")
    path = os.path.join(out_dir, "csv")
    write_labelled_csv(df.repartition(3), path)
    back = read_labelled_csv(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_paged_feed_source_reads_file_urls(spark, out_dir):
    for page in (1, 2):
        pathlib.Path(out_dir, f"page{page}.json").write_text(json.dumps({"page": page, "results": [{"id": page}]}))
    feed_source.register(spark)
    url = pathlib.Path(out_dir).as_uri() + "/page{page}.json"
    df = spark.read.format("sluice_feed").option("url", url).option("pages", "1-2").option("feed", "movie").load()
    got = sorted((r["requested_page"], r["http_status"], json.loads(r["body"])["page"]) for r in df.collect())
    assert got == [(1, 200, 1), (2, 200, 2)]
    capped = spark.read.format("sluice_feed").option("url", url).option("pages", "1-2").option("max_partitions", "1").load()
    assert capped.rdd.getNumPartitions() == 1 and capped.count() == 2


def test_live_poll_stream_fetches_whole_sweeps(spark, out_dir):
    import time

    for page in (1, 2, 3):
        pathlib.Path(out_dir, f"p{page}.json").write_text(json.dumps({"page": page, "results": []}))
    feeds = [{"feed": "movie", "url": pathlib.Path(out_dir).as_uri() + "/p{page}.json", "pages": "1-3"}]
    feed_source.register(spark)
    stream = spark.readStream.format("sluice_poll").option("feeds", json.dumps(feeds)).option("interval_seconds", "1").load()
    sink = os.path.join(out_dir, "polled")
    q = (stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", os.path.join(out_dir, "ck"))
         .trigger(processingTime="1 second").start())
    deadline = time.time() + 60
    while time.time() < deadline and len([p for p in q.recentProgress if p["numInputRows"] > 0]) < 2:
        time.sleep(0.5)
    q.stop()
    rows = spark.read.parquet(sink).collect()
    per_sweep = {}
    for r in rows:
        per_sweep.setdefault(r["sweep"], []).append(r["requested_page"])
    assert len(per_sweep) >= 2
    assert all(sorted(pages) == [1, 2, 3] for pages in per_sweep.values())


def test_publish_to_a_parquet_topic_table_and_read_back(spark, sf001, out_dir):
    from sluice.plans import feeds

    responses = spark.read.parquet(os.path.join(sf001, "feed_responses.parquet"))
    msgs = feeds.messages(responses)
    path = os.path.join(out_dir, "topics")
    feeds.publish(msgs, path=path)
    back = spark.read.parquet(path)
    assert back.count() == msgs.count()
    assert sorted(r["topic"] for r in back.select("topic").distinct().collect()) == ["films", "sports"]


def test_stop_words_from_a_text_file(spark, out_dir):
    from sluice.sources import stopwords

    # a made-up word list with a repeated and a capitalised entry
    p = pathlib.Path(out_dir, "words.txt")
    p.write_text("the\nof\nThe\nof\n\nim\n")
    table = stopwords.lookup_table(stopwords.read_text_list(spark, str(p)))
    assert sorted(r["word"] for r in table.collect()) == ["im", "of", "the"]


def test_a_task_holds_the_bodies_of_few_requests(spark):
    requests = spark.createDataFrame([(i, "movie", i + 1) for i in range(250)], "response_id long, feed string, requested_page int").coalesce(1)
    fetched = feed_source.fetch_pages(requests, lambda row: (200, f"made up {row['requested_page']}"))
    rows = fetched.select("response_id", "feed", "requested_page", "http_status", "body").orderBy("response_id").collect()
    assert [tuple(r) for r in rows] == [(i, "movie", i + 1, 200, f"made up {i + 1}") for i in range(250)]

    asked = []

    def fetch(row):
        asked.append(row["requested_page"])
        return 200, "made up"

    task = feed_source.fetch_pages(SimpleNamespace(sparkSession=spark, mapInArrow=lambda run, schema: run), fetch)
    first = next(task(iter([pa.RecordBatch.from_pydict({"feed": ["movie"] * 1000, "requested_page": list(range(1000))})])))
    assert first.num_rows == len(asked) <= 100

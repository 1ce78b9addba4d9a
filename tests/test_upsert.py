"""Keyed fold and partial upsert: the worked cases of a reduced title table."""

from __future__ import annotations

from pyspark.sql import functions as F

from sluice.operators import upsert
from sluice.operators.fold import fold

COLS = ["id", "title", "vote_count"]
TARGET = [(1, "Old", 10, 1), (2, "Kept", 5, 1), (4, "Wiped", 7, 1), (5, "Late", 9, 5)]
INCOMING = [(1, "New", 30, 2), (1, "Newer", 20, 3), (3, "First", 1, 2), (3, "Second", 2, 3), (4, "Wiped", None, 2), (5, "Late", 3, 4)]
SCHEMA = "id bigint, title string, vote_count bigint, ord int"


def _frames(spark):
    target = spark.createDataFrame(TARGET, SCHEMA)
    incoming = spark.createDataFrame(INCOMING, SCHEMA)
    return target, incoming


def _as_dict(df):
    return {r["id"]: (r["title"], r["vote_count"]) for r in df.collect()}


def test_plain_upsert_takes_last_incoming_metrics(spark):
    target, incoming = _frames(spark)
    folded = fold(incoming, "id", ["ord"], ["title"], ["vote_count"])
    got = _as_dict(upsert.upsert(target.select(*COLS), folded, "id", ["vote_count"], COLS, "full"))
    assert got == {1: ("Old", 20), 2: ("Kept", 5), 3: ("First", 2), 4: ("Wiped", None), 5: ("Late", 3)}
    got = _as_dict(upsert.upsert(target.select(*COLS), folded, "id", ["vote_count"], COLS, "metrics"))
    assert got[3] == (None, 2)


def test_fold_ignores_row_order_and_batch_split(spark):
    _, incoming = _frames(spark)
    a = fold(incoming, "id", ["ord"], ["title"], ["vote_count"]).collect()
    b = fold(incoming.orderBy(F.desc("ord")).repartition(3), "id", ["ord"], ["title"], ["vote_count"]).collect()
    assert sorted(a) == sorted(b)


def test_upsert_is_unchanged_by_replay(spark):
    target, incoming = _frames(spark)
    once = fold(incoming, "id", ["ord"], ["title"], ["vote_count"])
    twice = fold(incoming.unionByName(incoming), "id", ["ord"], ["title"], ["vote_count"])
    a = upsert.upsert(target.select(*COLS), once, "id", ["vote_count"], COLS)
    b = upsert.upsert(target.select(*COLS), twice, "id", ["vote_count"], COLS)
    assert sorted(a.collect()) == sorted(b.collect())


def test_first_n_and_delete(spark):
    target, incoming = _frames(spark)
    table = upsert.upsert(target.select(*COLS), fold(incoming, "id", ["ord"], ["title"], ["vote_count"]), "id", ["vote_count"], COLS)
    assert sorted(r["id"] for r in upsert.delete_first_n(table, "id", 2).collect()) == [3, 4, 5]
    assert upsert.delete_first_n(table, "id", 0).count() == 5
    assert upsert.delete_first_n(table, "id", 9).count() == 0
    assert [r["id"] for r in upsert.first_n(table, "id", 2).collect()] == [1, 2]

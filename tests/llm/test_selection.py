"""Whitening, license notices and target sampling against plain versions; all rows are made up for the tests."""

from __future__ import annotations

import math
import re
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import jobs, license_scan, target_sampling, whitening
from sluice.workspace import run_folder


def _vectors(spark, rows):
    return spark.createDataFrame([(i, [int(x) for x in row], "clash") for i, row in enumerate(rows)], "vec_id long, v array<long>, component string")


@pytest.mark.parametrize("shape", ["falling", "equal", "flat"])
def test_whitening_equals_an_eigendecomposition(spark, shape):
    rng = np.random.default_rng(5)
    spread = {"falling": 100 / np.arange(1, 25), "equal": np.full(24, 30), "flat": np.repeat([40, 0], [3, 21])}[shape]
    rows = np.rint(rng.standard_normal((900, 24)) * spread).astype(int) + 1_000_000
    if shape == "equal":  # every axis has the same variance
        rows = np.concatenate([np.eye(24), -np.eye(24)]).astype(int) * 50
    rows = np.concatenate([rows, rows[:1].repeat(300, axis=0)])
    model = whitening.fit(_vectors(spark, rows), "v", run_folder(spark), 10)
    distinct = np.unique(rows, axis=0)
    covariance = np.cov(distinct.T, bias=True)
    values = np.linalg.eigvalsh(covariance)[::-1][:10]
    values = values[values > 1e-9]
    assert model.n == len(distinct) and (model.sums == distinct.sum(axis=0)).all()
    assert np.allclose(model.variances, values, rtol=1e-11)
    assert np.abs(covariance @ model.components - model.components * values).max() < 1e-9 * values[0]
    assert math.isclose(model.total_variance, np.trace(covariance)) and model.identity_error < 1e-11
    got = whitening.apply(_vectors(spark, rows), "v", model, "vec_id").toPandas().sort_values(["vec_id", "component"])
    assert np.allclose(got["whitened"].to_numpy().reshape(len(rows), -1), (rows - distinct.mean(axis=0)) @ model.components / np.sqrt(values), atol=1e-9)
    exact = [sum((model.n * int(x) - int(s)) ** 2 for x, s in zip(row, model.sums, strict=True)) for row in rows]
    assert got["deviation"].tolist() == np.repeat(exact, len(values)).tolist()


def test_whitening_leaves_out_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (None, [3.0, 1.0]), (1, [1.0, 2.0]), (2, None), (3, [None, 1.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [1.0]), (7, [])]
    folder = run_folder(spark)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    table.write.parquet(f"{folder}/embeddings.parquet")
    got = jobs.whiten_embeddings(spark, folder).collect()
    assert sorted(str(r["vec_id"]) for r in got) == ["1", "1", "None"] and {r["n"] for r in got} == {2}
    for i, some in enumerate([table.limit(0), table.where("vec_id = 1"), table.where("vec_id = 2")]):  # nothing, no variance, null only
        some.write.parquet(f"{folder}/{i}/embeddings.parquet")
        assert jobs.whiten_embeddings(spark, f"{folder}/{i}").collect() == []


NOTICE = license_scan.TEMPLATES[3][1]
TEXTS = [
    None,
    "",
    "?!",
    "MIT license",
    "The MIT   License, an mit license; General public. License",
    "Some words. Licensed under CC BY-NC 4.0. More words.",
    f"Before. {NOTICE} After.",
    "Before. " + NOTICE.replace("free of charge", "entirely free of any charge").replace("merge, ", "") + " After.",
    NOTICE[: len(NOTICE) // 2],
    "word " * 30_000 + "released under the mit license",
    "É licensed under the apache license version 2 0 " * 3,
]


def test_license_notices_and_phrases(spark):
    rows = [(i % 4 or None, text, "clash") for i, text in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "doc_id long, text string, row string").coalesce(1)
    found = {r["n_words"]: r for r in license_scan.scan(table, run_folder(spark)).collect()}
    assert license_scan.scan(table, run_folder(spark)).count() == len(TEXTS)
    for text in TEXTS:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        row, spaced = found[len(words)], {p: p.split() for p in license_scan.PHRASES}
        places = sorted(i for p in spaced.values() for i in range(len(words)) if words[i : i + len(p)] == p)
        assert row["places"] == places
    spans = {n: [(s["label"], s["start"]) for s in r["spans"]] for n, r in found.items()}
    by_text = [spans[len(license_scan_words(text))] for text in TEXTS]
    assert by_text[:5] == [[]] * 5
    assert by_text[5] == [("cc-by-nc", 2)]
    assert by_text[6] == [("mit", 1)] and by_text[7] == [("mit", 9)]  # the words before the first edit are too few to be found
    assert by_text[8] == []
    assert by_text[9] == [("mit", 30_000)]
    assert by_text[10] == [("apache", 1), ("apache", 10), ("apache", 19)]


def license_scan_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def test_bucket_counts_and_weights_equal_plain_ones(spark):
    texts = [None, "", "!", "One", "one, ONE two\tÜber-x 7", "a b " * 5000]
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, weight string")

    def features(text):
        words = license_scan_words(text)
        return [*words, *(f"{a} {b}" for a, b in zip(words, words[1:], strict=False))]

    counts = np.zeros(50, int)
    for text in texts:
        for feature in features(text):
            counts[crc32(feature.encode()) % 50] += 1
    # "Ü" stays as it is: only A-Z are lower-cased, while str.lower would change it.
    texts[4] = texts[4].replace("Ü", "ü")
    same = table.withColumn("text", F.replace("text", F.lit("Ü"), F.lit("ü")))
    assert (target_sampling.bucket_counts(same, "text", 2, 50) == counts).all()
    gain = np.arange(50) * 7 - 100
    for row in target_sampling.weigh(same, gain, 2).collect():
        own = features(texts[row["doc_id"]])
        total = sum(int(gain[crc32(f.encode()) % 50]) for f in own)
        assert (row["n_features"], row["weight"]) == (len(own), math.floor(total / len(own)) if own else 0)
    assert target_sampling.bucket_counts(table.limit(0), "text", 2, 50).sum() == 0
    assert target_sampling.gains(np.array([3, 0]), np.array([0, 1])).tolist() == [math.floor(1000 * math.log(5 / 12)), math.floor(1000 * math.log(10 / 3))]


def test_draw_ranks_the_highest_scores(spark):
    rng = np.random.default_rng(1)
    rows = [(None if i % 90 == 0 else i // 2, int(s), bool(i % 3)) for i, s in enumerate(rng.integers(0, 60, 2000))]
    folder = run_folder(spark)
    spark.createDataFrame(rows, "doc_id long, score long, fits boolean").write.parquet(f"{folder}/rows")
    table = spark.read.parquet(f"{folder}/rows")
    got = target_sampling.draw(table, F.col("fits"), 25, folder).collect()
    assert len(got) == len(rows)
    order = lambda r: (-r[1], math.inf if r[0] is None else r[0])
    best = sorted((r for r in rows if r[2]), key=order)[: sum(r[2] for r in rows) * 25 // 100]
    drawn = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, len(best) + 1)) and list(map(order, drawn)) == list(map(order, best))
    assert target_sampling.draw(table.limit(0), F.col("fits"), 25, run_folder(spark)).count() == 0

"""Stop-word removal, cleaning, tokenizing and hashed TF-IDF on built posts."""

from __future__ import annotations

import math
import os
import struct

import pytest
from pyspark.sql import functions as F

from sluice.jobs import JOBS
from sluice.operators import text as TX
from tests.helpers import write_tables

# A small stop-word list made for these tests (one capitalised and one repeated entry).
WORDS = ["the", "of", "is", "a", "in", "The", "of"]
CASES = [
    (1, "The Café is GREAT!", "Café GREAT!", "caf great"),
    (2, "I'm in, the end", "I'm in, end", "im in end"),
    (3, "a  `b` - c", " `b` - c", " `b`  c"),
    (4, "go go\nthe end", "go go\nthe end", "go go\nthe end"),
    (5, "the of", "", ""),
    (6, None, None, None),
    (7, "  the  ", "   ", "   "),
    (8, 'say ""hi"" ', "say hi ", "say hi "),
]


def _posts(spark):
    return spark.createDataFrame([(i, c, "pos") for i, c, _, _ in CASES], "post_id bigint, content string, sentiment string")


def test_text_clean_cases(spark):
    words = spark.createDataFrame([(w,) for w in WORDS], "word string")
    got = {r["post_id"]: (r["content"], r["cleaned_content"]) for r in TX.text_clean(_posts(spark), words).collect()}
    for i, _, content, cleaned in CASES:
        if i == 8:
            continue
        assert got[i] == (content, cleaned), i
    assert got[8][1] == "say hi "


def test_a_long_word_list_works_like_a_short_one(spark):
    words = spark.createDataFrame([(w,) for w in WORDS], "word string")
    filler = spark.range(100_001).select(F.concat(F.lit("filler"), "id").alias("word"))
    short = TX.remove_stopwords(_posts(spark), "content", words).collect()
    long = TX.remove_stopwords(_posts(spark), "content", words.unionByName(filler)).collect()
    assert sorted(short, key=lambda r: r["post_id"]) == sorted(long, key=lambda r: r["post_id"])


def murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, signed."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for (k,) in struct.iter_unpack("<I", data[: n * 4]):
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n * 4:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def bucket(token: str, width: int) -> int:
    return murmur3_x86_32(token.encode("utf-8")) % width


def java_split_ws(s: str) -> list[str]:
    import re

    parts = re.split(r"[ \t\n\x0b\f\r]", s)
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and s != "":
        return []
    return parts


def test_bucket_reference_values():
    assert [bucket(t, 20) for t in ["a", "ab", "hello", "café", ""]] == [7, 19, 9, 1, 12]


def test_labelled_text_case(spark, out_dir):
    posts = spark.createDataFrame(
        [(1, "Good good film", "pos"), (2, "bad film", "neg"), (3, None, "pos"), (4, "film", None)],
        "post_id bigint, content string, sentiment string",
    )
    folder = write_tables(spark, os.path.join(out_dir, "t"), posts=posts)
    got = {r["post_id"]: r for r in JOBS["text_featurize"](spark, folder).collect()}
    assert {i: r["sentiment_label"] for i, r in got.items()} == {1: 0.0, 2: 2.0, 3: 0.0, 4: 1.0}

    def nz(v):
        return {i: round(x, 6) for i, x in enumerate(v) if x}

    assert nz(got[1]["raw_features"]) == {3: 1.0, 8: 2.0}
    assert nz(got[1]["features"]) == {3: 0.223144, 8: 1.832581}
    assert nz(got[2]["features"]) == {3: 0.223144, 16: 0.916291}
    assert nz(got[3]["features"]) == {12: 0.916291}
    assert got[3]["content"] == "" and got[4]["sentiment"] == ""


@pytest.mark.parametrize("width", [20, 262144])
def test_tfidf_matches_brute_force(spark, sf001, width):
    posts = spark.read.parquet(os.path.join(sf001, "posts.parquet")).collect()
    docs = [java_split_ws((p["content"] or "").lower()) for p in posts]
    n = len(docs)
    df = {}
    for toks in docs:
        for b in {bucket(t, width) for t in toks}:
            df[b] = df.get(b, 0) + 1
    want = []
    for p, toks in zip(posts, docs):
        counts = {}
        for t in toks:
            b = bucket(t, width)
            counts[b] = counts.get(b, 0) + 1
        for b, c in counts.items():
            want.append((p["post_id"], b, float(c), round(c * math.log((n + 1) / (df[b] + 1)), 6)))
    if width == 20:
        got = []
        for r in JOBS["text_featurize"](spark, sf001).collect():
            for b, (c, w) in enumerate(zip(r["raw_features"], r["features"])):
                if c:
                    got.append((r["post_id"], b, c, round(w, 6)))
        idf = {r["bucket"]: (r["doc_freq"], r["idf"]) for r in JOBS["idf_fit"](spark, sf001).collect()}
        assert len(idf) == 20
        for b in range(20):
            assert idf[b][0] == df.get(b, 0)
            assert abs(idf[b][1] - math.log((n + 1) / (df.get(b, 0) + 1))) < 1e-9
    else:
        got = [(r["post_id"], r["bucket"], r["tf"], round(r["weight"], 6)) for r in JOBS["tfidf_wide"](spark, sf001).collect()]
    assert sorted(got) == sorted(want)


def test_tokenize_edges(spark, out_dir):
    posts = spark.createDataFrame([(1, ""), (2, " "), (3, " a\tB\n\x0bc  "), (4, None)], "post_id bigint, content string")
    folder = write_tables(spark, os.path.join(out_dir, "t"), posts=posts.withColumn("sentiment", F.lit("x")))
    got = {r["post_id"]: r["words"] for r in JOBS["tokenize"](spark, folder).collect()}
    assert got == {1: [""], 2: [], 3: ["", "a", "b", "", "c"], 4: [""]}

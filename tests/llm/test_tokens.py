"""BPE, token files and packing against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import base64
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sluice.llm import bpe, packing, simple8b, token_files
from sluice.workspace import run_folder

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up for the test.
TEXTS = [None, "", " ", "  two  spaces \n and\n\nlines \t", "it's they'll", "日本語 テスト 😀", "a" * 2000, "word " * 700, "word " * 700, "<|endoftext|> x"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(7 * i % 31, text, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_bpe_equals_tiktoken_and_decodes(spark, documents):
    import tiktoken

    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = documents.withColumn("ids", bpe.encode(spark, "text", RANKS)).withColumn("back", bpe.decode(spark, "ids", RANKS)).collect()
    for row in rows:
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]).decode() == (row["text"] or "")
    assert documents.limit(0).select(bpe.encode(spark, "text", RANKS)).count() == 0


@pytest.mark.parametrize("bits", [1, 16, 30, 60, 64])
def test_simple8b_round_trip(bits):
    values = np.random.default_rng(bits).integers(0, 2**bits - 1, 3000, dtype=np.uint64, endpoint=True)
    values[::3] >>= np.uint64(bits // 2)
    for n in (0, 1, 59, 61, 3000):
        assert (simple8b.unpack(simple8b.pack(values[:n])) == values[:n]).all()


def test_token_files_hold_every_document_in_order(spark, documents):
    folder = run_folder(spark)
    token_files.write(documents, TOKENIZER, 2, folder)
    got = {r["key"]: r for r in token_files.read(spark, folder).collect()}
    library, start = Tokenizer.from_file(TOKENIZER), 0
    library.encode_special_tokens = True
    texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    for key in sorted(texts):
        ids = [*library.encode(texts[key], add_special_tokens=False).ids, 2]
        assert (got[key]["start"], np.frombuffer(got[key]["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)
    empty = run_folder(spark)
    token_files.write(documents.limit(0), TOKENIZER, 2, empty)
    assert token_files.read(spark, empty).count() == 0


def test_packing_places_every_piece_once(spark, documents):
    pieces = packing.cut(documents, TOKENIZER, 2, 64)
    folder = run_folder(spark)
    pieces.write.parquet(f"{folder}/pieces")
    packed = packing.pack(spark.read.parquet(f"{folder}/pieces"), folder, 64).toPandas()
    assert len(packed) == pieces.count()
    for _, one in packed.sort_values("offset").groupby("sequence_id"):
        assert one["offset"].tolist() == [0, *one["length"].cumsum().tolist()[:-1]] and one["length"].sum() <= 64
    for _, one in packed.sort_values("piece").groupby("key"):
        assert (one["length"].iloc[1:] == 64).all() and one["start"].tolist() == [0, *one["length"].cumsum().tolist()[:-1]]
    assert packing.pack(spark.read.parquet(f"{folder}/pieces").limit(0), run_folder(spark), 64).count() == 0


def test_bound_never_exceeds_the_fewest_bins():
    def fewest(sizes: list[int], room: tuple[int, ...] = ()) -> int:
        if not sizes:
            return len(room)
        first, rest = sizes[0], sizes[1:]
        options = [fewest(rest, (*room[:i], r - first, *room[i + 1 :])) for i, r in enumerate(room) if r >= first]
        return min([*options, fewest(rest, (*room, 12 - first))])

    rng = np.random.default_rng(3)
    for _ in range(60):
        sizes = rng.integers(1, 13, rng.integers(1, 8))
        bins, _ = packing.best_fit(sizes, 12)
        assert packing.least_bins(sizes, 12) <= fewest(sizes.tolist()) <= bins.max() + 1


def test_packing_of_a_sorted_table_needs_no_more_sequences(spark):
    rows = spark.range(0, 2000, 1, 2).selectExpr("id as key", "0 as piece", "if(id < 1000, 600L, 400L) as length")
    packed = packing.pack(rows, run_folder(spark), 1024)
    assert packed.count() == 2000 and packed.select("sequence_id").distinct().count() == 1000


def test_packing_deals_anew_what_separate_partitions_left(spark, monkeypatch):
    monkeypatch.setattr(packing, "SPREAD_ROWS", 100)
    rows = spark.range(0, 2000, 1, 2).selectExpr("id as key", "0 as piece", "if(id < 1000, 600L, 400L) as length")
    packed = packing.pack(rows, run_folder(spark), 1024)
    assert packed.count() == 2000 and packed.select("sequence_id").distinct().count() == 1000


def test_pipeline_stages_keep_rows_with_null_and_repeated_ids(spark):
    rows = [(None, "one text"), (None, "another text"), (1, "a third text"), (1, "a third text"), (1, "not the same"), (None, "seen twice"), (5, "seen twice")]
    folder = run_folder(spark)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents")
    left = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(f"{folder}/documents"), folder)
    left.write.parquet(f"{folder}/left")
    left = spark.read.parquet(f"{folder}/left")
    assert sorted(map(str, left.collect())) == sorted(str(r) for r in spark.createDataFrame([*rows[:3], rows[4], rows[6]], left.schema).collect())
    packed = corpus_pipeline.pack(spark, left, folder).collect()
    assert sorted(str(r["doc_id"]) for r in packed) == ["1", "1", "5", "None", "None"]
    assert len({(r["sequence_id"], r["offset"]) for r in packed}) == 5

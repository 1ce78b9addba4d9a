"""Similarity join, shards, fingerprints, toxicity and quality on small made-up documents."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from functools import reduce

import xxhash
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from sluice.llm import fingerprints, jobs, ngram_join, quality, sharding, toxicity
from sluice.workspace import run_folder


def _texts(seed: int = 4) -> list[str | None]:
    """Random texts with near copies of one in ten words changed, exact copies and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = []
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(20, 200))
        texts.append(" ".join(base))
        for changes in (1, 2, 5):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return [*texts, *texts[:30], texts[0], None, "", "one two", "One  two", "x" * 50_000]


def test_join_equals_brute_force(spark):
    texts = _texts()
    got = {r["doc_id"]: r for r in ngram_join.join(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), run_folder(spark)).collect()}
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    linked = [[j for j, b in enumerate(sets) if j != i and (a == b or len(a & b) >= 0.8 * len(a | b))] for i, a in enumerate(sets)]
    label = list(range(len(sets)))
    for _ in sets:
        label = [min([label[i], *(label[j] for j in linked[i])]) for i in range(len(sets))]
    assert {i: (len(linked[i]), label[i]) for i in got} == {i: (r["n_links"], r["class_id"]) for i, r in got.items()}
    assert len(got) == len(texts)


def test_join_compares_large_clusters_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 10)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join([*words, f"end{i}"])) for i in range(45)]
    got = ngram_join.join(spark.createDataFrame(rows, "doc_id long, text string"), run_folder(spark)).collect()
    assert {(r["class_id"], r["n_links"]) for r in got} == {(0, 44)}
    assert ngram_join.join(spark.createDataFrame([], "doc_id long, text string"), run_folder(spark)).count() == 0


def test_shards_are_even_and_keep_copies_together(spark):
    hubs = [(i, f"t{i // 3}" if i < 90 else "large" if i < 290 else f"single{i}") for i in range(600)]
    links = spark.createDataFrame(hubs, "doc_id long, hub string")
    placed = sharding.balanced_shards(links, links, 6, run_folder(spark)).toPandas()
    assert placed.groupby("shard").size().tolist() == [100] * 6
    assert all(sorted(one) == list(range(100)) for _, one in placed.groupby("shard")["slot"])
    shards = placed.set_index("doc_id")["shard"]
    assert sum(shards[3 * i : 3 * i + 2].nunique() == 1 for i in range(30)) >= 27
    assert sharding.balanced_shards(links.limit(0), links.limit(0), 6, run_folder(spark)).count() == 0


def _kept_pairs(rows, shards) -> float:
    """Share of linked pairs that are in one shard."""
    together = pairs = 0
    for _, one in rows.assign(shard=rows["doc_id"].map(shards)).dropna().groupby("hub"):
        pairs += len(one) * (len(one) - 1)
        together += sum(n * (n - 1) for n in one["shard"].value_counts())
    return together / pairs


def test_shards_keep_groups_together_without_unlinked_documents(spark):
    fours = [(i, f"t{i // 4}") for i in range(960)]
    large = [(i, "large" if i < 320 else f"t{i // 2}" if i < 900 else None) for i in range(960)]
    crossed = [(i, f"t{i // 4}") for i in range(960)] + [(i, f"c{i // 8}") for i in range(0, 960, 4)]
    for hubs, least in ((fours, 1.0), (large, 0.3), (crossed, 0.9)):
        links = spark.createDataFrame(hubs, "doc_id long, hub string")
        placed = sharding.balanced_shards(links.select("doc_id").distinct(), links, 8, run_folder(spark)).toPandas()
        assert placed.groupby("shard").size().tolist() == [120] * 8
        assert all(sorted(one) == list(range(120)) for _, one in placed.groupby("shard")["slot"])
        shards = placed.set_index("doc_id")["shard"]
        assert _kept_pairs(links.toPandas(), shards) >= least
        if hubs is large:
            assert sum(shards[i] == shards[i + 1] for i in range(320, 900, 2)) >= 283


def test_shard_plan_fills_every_shard_and_splits_few_groups():
    rng = random.Random(3)
    for _ in range(200):
        rooms = [rng.randint(20, 22) for _ in range(5)]
        counts, left = {}, sum(rooms)
        while left > 1 and rng.random() < 0.95:
            size = rng.randint(2, min(left, 30))
            counts[size] = counts.get(size, 0) + 1
            left -= size
        whole, cuts = sharding.plan(counts, rooms)
        filled = [sum((w[2] - w[1]) * w[0] for w in whole if w[3] == s) + sum(c[2] - c[1] for c in cuts if c[3] == s) for s in range(5)]
        assert filled == rooms
        assert {size: sum(w[2] - w[1] for w in whole if w[0] == size) for size in counts} == counts
        assert sum(w[3] is None for w in whole) <= 5


def test_sharding_keeps_rows_with_null_and_repeated_ids(spark):
    folder = run_folder(spark)
    rows = [(None, "a"), (None, "b"), (1, "c"), (1, "c"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    got = jobs.shard_documents(spark, folder).collect()
    assert sorted(str(r["doc_id"]) for r in got) == ["1", "1", "2", "None", "None"]
    assert len({(r["shard"], r["slot"]) for r in got}) == 5


def test_fingerprints_of_equal_edited_and_other_texts(spark):
    rng = random.Random(2)
    words = [f"term{i}" for i in range(3000)]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(60)]
    rows = [(i, text) for i, text in enumerate([*texts, texts[0], None, ""])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    table = fingerprints.lexicon(documents)
    signed = fingerprints.with_signatures(documents.withColumn("edited", F.concat(F.substr("text", F.lit(1), F.lit(1300)), F.lit("new words here"))), table, "text", "own")
    signed = fingerprints.with_signatures(signed, table, "edited", "other")
    signed = fingerprints.with_next(signed, ["text", "own"], documents.select("doc_id"))
    got = {r["doc_id"]: r for r in signed.select("*", fingerprints.likeness("own", "other").alias("near"), fingerprints.likeness("own", "next_own").alias("far"), fingerprints.as_text("own").alias("print")).collect()}
    assert got[0]["print"] == got[60]["print"] and got[61]["print"] == got[62]["print"] == ""
    assert [got[i]["next_text"] for i, _ in rows] == [*(text for _, text in rows[1:]), rows[0][1]]
    near, far = ([got[i][name] for i in range(59)] for name in ("near", "far"))
    assert sum(near) / 59 > 0.5 > 0.2 > sum(far) / 59 and min(near) > max(far)


def _plain_signatures(text: str, in_band) -> list[int]:
    """The signatures of a text by their definition: the sorted terms of each lexicon, hashed one after the other."""
    hashed = lambda values, seed=42: reduce(lambda h, v: xxhash.xxh64_intdigest(v, h), values, seed)
    all_terms = {hashed([w.encode()]) for w in re.split(r"[^\w]+|_", text.lower()) if w}
    band = {t for t in all_terms if in_band(t)} or all_terms
    found = set()
    for series in range(fingerprints.SERIES + 1):
        members: dict[int, list[int]] = {}
        for t in band:
            bits = t if series % 2 else hashed([t.to_bytes(8, "little"), (series // 2).to_bytes(4, "little")])
            bits = bits >> 11 * (series // 2) & 2047
            zeros = 11 if not bits else (bits & -bits).bit_length() - 1
            if series == fingerprints.SERIES or zeros >= 3:
                members.setdefault(0 if series == fingerprints.SERIES else 11 - zeros, []).append(t >> 12)
        own: list[int] = []
        for size in sorted(members):
            lexicon = series << 4 | size
            own += [(lexicon << 52 | t).to_bytes(8, "little") for t in sorted(members[size])]
            # A series starts from nothing, and each hash is the seed of the next.
            h = 0
            for code in own:
                h = hashed([h.to_bytes(8, "little"), code])
            found.add(lexicon << 24 | h >> 40)
    return sorted(found)


def test_fingerprints_equal_plain_ones(spark):
    rng = random.Random(8)
    words = [f"term{i}" for i in range(900)]
    texts = [*(" ".join(rng.choices(words, k=k)) for k in (1, 3, 30, 300, 900) for _ in range(6)), "", "only these words", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = fingerprints.lexicon(documents)
    for row in fingerprints.with_signatures(documents, table, "text", "own").collect():
        assert sorted(row["own"]) == (_plain_signatures(row["text"], lambda t: table[t >> 44] == 1) if row["text"] else [])


def test_rows_without_or_with_equal_ids_keep_their_place(spark):
    page = "<p>" + "made up " * 30 + "</p>"
    ids = [None, None, 3, 3, 4, 9]
    folder = run_folder(spark)
    spark.createDataFrame([(i, None, page if n else "short") for n, i in enumerate(ids)], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    spark.createDataFrame([(i, f"text number {n} " * 9) for n, i in enumerate(ids)], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    archived = jobs.archive_pages(spark, folder).collect()
    assert sorted((str(r["page_id"]), r["record_type"], r["refers_to"]) for r in archived) == [
        ("3", "response", None), ("3", "response", None), ("4", "revisit", 3), ("9", "revisit", 3), ("None", "response", None), ("None", "revisit", 3)
    ]
    files = jobs.token_file_documents(spark, folder).orderBy("start").collect()
    assert [r["doc_id"] for r in files] == ids and files[0]["start"] == 0
    linked = jobs.join_documents(spark, folder).collect()
    assert sorted(str(r["doc_id"]) for r in linked) == sorted(map(str, ids)) and len({r["class_id"] for r in linked}) == 6
    prints = jobs.fingerprint_documents(spark, folder).collect()
    assert len(prints) == 6 and all(r["edited_sha256"] for r in prints) and len({r["edited_sha256"] for r in prints}) == 6


def test_pipeline_keeps_one_near_copy_with_all_its_columns(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(None, text, 1), (7, text + " end", 2), (3, text, 3), (3, "another text", 4), (None, None, 5), (9, "", 6)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row int").withColumn("class_id", F.lit("own"))
    kept = corpus_pipeline.drop_near_copies(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted(r["row"] for r in kept.collect()) == [3, 4, 6]
    assert corpus_pipeline.drop_near_copies(spark, documents.limit(0), "").count() == 0


def test_toxicity_learns_stems_and_weighs_misspellings_and_quotes(spark):
    rng = random.Random(1)
    words = ["walk", "river", "green", "music", "paper", "window", "bread", "cloud"]
    rows = []
    for i in range(200):
        text = rng.choices(words, k=30)
        if i % 4 == 0:  # invented terms of abuse
            text[rng.randrange(30)] = rng.choice(["grumblor", "snarkwit"])
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame([*rows, (900, None, 1), (901, "river", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert all((model.score(text) >= toxicity.THRESHOLD) == bool(toxic) for _, text, toxic in rows)
    assert model.score(None) == model.score("") == model.score("river bread") == 0
    assert model.score("you grumblor") > model.score("you grumbler") > 0
    assert model.score('he said "grumblor" twice') < model.score("you grumblor twice")
    assert toxicity.fit(table.limit(0), table.limit(0)).score("grumblor") == 0
    scored = table.select(toxicity.score(model, "text").alias("score")).collect()
    assert len(scored) == 202


def test_quality_measures_and_bands(spark):
    rng = random.Random(6)
    prose = " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(60))
    window = "a b c d e f g h"
    repeats = f"{window} x {window}\nsame line\nsame line\n\n\n#|"
    noise = hashlib.sha512(b"0").hexdigest()
    for i in range(60):
        noise += " " + "".join(rng.choices([chr(c) for c in range(33, 127)], k=60))
    compress = zstandard.ZstdCompressor(level=3).compress
    assert quality.measure(repeats, compress)[:5] == (22, 35, 2, 1, 16)
    assert quality.measure(None, compress)[:5] == quality.measure("", compress)[:5] == (0, 0, 0, 0, 0)
    texts = [(0, prose), (1, "spam eggs " * 500), (2, noise), (3, None)]
    rows = spark.createDataFrame(texts, "doc_id long, text string").select("doc_id", quality.measures("text").alias("m")).collect()
    assert {r["doc_id"]: r["m"]["kept"] for r in rows} == {0: True, 1: False, 2: False, 3: False}


def test_quality_finds_junk_in_any_part_of_a_text():
    rng = random.Random(9)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(1500)]
    prose = " ".join(rng.choices(words, k=4000))
    # Made up for the test: encoded random bytes, and words of random letters and digits.
    encoded = base64.b64encode(rng.randbytes(3000)).decode()
    noise = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=rng.randint(3, 9))) for _ in range(900))
    compress = zstandard.ZstdCompressor(level=3).compress
    kept = [quality.measure(text, compress)[-1] for text in (prose[:12_200], prose[:4100] + encoded[:3900], prose[:8200] + encoded, noise, noise[:2000])]
    assert kept == [True, False, False, False, False]


def test_one_misspelt_term_is_enough_where_labels_show_it(spark):
    # Invented terms of abuse, each misspelling in one document.
    rows = [(i, f"river green {'grumblor' if i < 20 else chr(77 + i) + 'rumblor'} paper{i}", 1) for i in range(30)]
    rows += [(i, f"river green music paper{i}", 0) for i in range(30, 90)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert model.score("green zrumblor") >= toxicity.THRESHOLD > model.score("green river")

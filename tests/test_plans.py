"""Physical plans: row-local work stays shuffle-free, folds pre-aggregate, scans prune."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sluice.operators import landing
from sluice.plans import catalog, text


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_clean_has_no_shuffle_and_no_python(spark, sf001):
    p = plan(text.text_clean(spark, sf001))
    assert "Exchange" not in p and "Python" not in p and "ArrowEval" not in p


def test_key_fold_aggregates_before_the_shuffle(spark, sf001):
    p = plan(catalog.key_fold(spark, sf001))
    assert "partial_min_by" in p and "partial_max_by" in p


def test_landing_read_prunes_partitions(spark, sf001, out_dir):
    from sluice.plans.topics import land_messages, read_messages

    path = os.path.join(out_dir, "landing")
    land_messages(spark, read_messages(spark, sf001), path)
    df = spark.read.parquet(path).where((F.col("type") == "movie") & (F.col("snapshot_date") == "2024-09-05"))
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in p and "movie" in p
    assert 0 < df.count() <= landing.read_if_exists(spark, path).count()


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(catalog.first_n(spark, sf001).select("id"))
    assert "ReadSchema: struct<id:bigint>" in p


def test_stop_words_are_looked_up_in_a_hash_set(spark, sf001):
    p = plan(text.remove_stopwords(spark, sf001))
    assert "INSET" in p and "array_contains" not in p

"""Run folders: fresh per run, and never replacing what exists."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from sluice.plans.run import Run


def test_runs_get_fresh_folders(spark):
    assert Run(spark, label="x").folder != Run(spark, label="x").folder


def test_a_run_never_replaces_an_existing_table(spark, out_dir):
    run = Run(spark, out_dir, "x")
    df = spark.range(3)
    run.write(df, "t")
    with pytest.raises(AnalysisException):
        run.write(df, "t")
    assert spark.read.parquet(run.path("t")).count() == 3

"""Output handling shared by the jobs: a fresh run folder per job run."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sluice.workspace import run_folder


class RejectedInput(ValueError):
    """Raised by a strict run when its input holds rows that would be quarantined."""


class Run:
    """A job run writing under its own folder; nothing it reads is overwritten.

    With ``strict`` a run fails on the first non-empty quarantine instead of
    setting the rows aside.
    """

    def __init__(self, spark: SparkSession, out: str | None = None, label: str = "run", strict: bool = False):
        self.spark = spark
        self.strict = strict
        self.folder = out.rstrip("/") if out else run_folder(spark, label=label)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, df: DataFrame, name: str, partition_by=None, mode: str = "errorifexists") -> str:
        path = self.path(name)
        w = df.write.mode(mode)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return path

    def write_and_read(self, df: DataFrame, name: str, partition_by=None) -> DataFrame:
        """The same rows as a stored table; jobs with several outputs from one input decode it once this way."""
        return self.spark.read.schema(df.schema).parquet(self.write(df, name, partition_by))

    def quarantine(self, df: DataFrame, name: str) -> str:
        path = self.write(df, f"quarantine/{name}")
        if self.strict:
            bad = self.spark.read.parquet(path)
            if bad.limit(1).count():
                raise RejectedInput(f"{name}: rejected rows, first ones in {path}: {bad.limit(3).collect()}")
        return path


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        reader = spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise

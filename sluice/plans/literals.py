"""Jobs over text lines holding lists of dicts in literal notation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.literals import parse_literal_list
from sluice.plans.run import Run
from sluice.sources.tables import read_table


def parsed_lines(spark: SparkSession, tables: str) -> DataFrame:
    lines = read_table(spark, tables, "list_lines")
    return lines.select("line_id", parse_literal_list(F.col("line")).alias("p"))


def literal_list_explode(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """One row per dict of each valid line, the dict as JSON text; bad lines quarantined."""
    run = Run(spark, out, "literal_list_explode")
    parsed = run.write_and_read(parsed_lines(spark, tables).select("line_id", "p.entries", "p.reason"), "parsed")
    run.quarantine(parsed.where(F.col("reason").isNotNull()).select("line_id", "reason"), "lines")
    return parsed.where(F.col("reason").isNull()).select("line_id", F.posexplode("entries").alias("pos", "entry"))


def literal_list_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that do not hold a list or tuple of dicts, with the reason."""
    parsed = parsed_lines(spark, tables)
    return parsed.where(F.col("p.reason").isNotNull()).select("line_id", F.col("p.reason").alias("reason"))

"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest id that each id of ``edges`` (``a``, ``b``: long) is connected to: ``id, component``.

    In each round every id takes the smallest label around it, then the label of that label, so that long chains
    take few rounds. Rounds are written under ``folder``, shared by all executors.
    """
    spark = edges.sparkSession
    edges.where("a != b").select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("component")).write.parquet(f"{folder}/labels=0")
    step = 0
    while True:
        labels, step = spark.read.parquet(f"{folder}/labels={step}"), step + 1
        around = edges.join(labels.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        nearer = labels.join(around, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        nearer.join(jump, "component", "left").select("id", F.coalesce("next", "component").alias("component"), "old").write.parquet(f"{folder}/labels={step}")
        if spark.read.parquet(f"{folder}/labels={step}").where("component != old").isEmpty():
            return spark.read.parquet(f"{folder}/labels={step}").select("id", "component")

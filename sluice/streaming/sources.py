"""Streaming readers for topic messages, feed responses and posts.

``kafka_options`` (with ``kafka.bootstrap.servers``) reads a live topic with
Spark's Kafka source; otherwise a folder of Parquet files with the same
columns is read with the file source, which is how saved messages are
replayed and how the jobs are tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.sources.tables import read_table


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The named table of ``folder`` read as a stream, whether it is one file or a folder of part files."""
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source lists folders, and takes a single file only as the match of a pattern.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def folder_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every Parquet file arriving in ``path`` read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, kafka_options: dict, topics: str, starting_offsets: str = "latest") -> DataFrame:
    """A live topic subscription (needs the Spark Kafka connector on the classpath)."""
    return (
        spark.readStream.format("kafka").options(**kafka_options)
        .option("subscribe", topics).option("startingOffsets", starting_offsets).load()
    )

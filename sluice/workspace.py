"""Where jobs write their outputs.

Every job writes to a fresh run folder so that it never overwrites a table it
is reading and a rerun starts clean. The base folder is the shared
``spark.checkpoint.dir`` of the session unless the caller names one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, else ``SparkContext.setCheckpointDir``'s."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir() or None
    if not base:
        raise ValueError(
            "no output folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a shared folder, or pass one explicitly"
        )
    return base.rstrip("/")


def run_folder(spark: SparkSession, base: str | None = None, label: str = "run") -> str:
    """A new, unique folder under ``base`` (default: the session's checkpoint dir)."""
    root = (base or checkpoint_base(spark)).rstrip("/")
    return f"{root}/sluice/{label}-{uuid.uuid4().hex}"

"""Tables that grow by small layers, all read through one record per commit.

A commit may change several tables. Each gets a layer, a folder that holds only new and changed rows, and then one small
file names the layers that count from now on. Readers go by the newest of these files: they see a commit whole or not at
all, and keep what they started with, as no layer is ever changed. A writer that stops early leaves folders that
nobody reads. Of rows with equal keys the newest counts. Once there are ``FAN`` layers of one size they are merged into
a larger one, so that a row is rewritten only a few times however many commits follow.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.plans.run import read_if_exists

FAN = 8
COMMIT = "number long, batch long, layers map<string, array<struct<name: string, commits: int>>>"


@dataclass(frozen=True)
class Table:
    """``parts`` are the columns by which folders are split; reads that filter them skip the others.

    ``order`` tells which of the rows with equal keys is the newest: the one of the latest layer if not given.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    parts: tuple[str, ...]
    order: tuple[str, ...] = ("layer",)

    def newest(self, rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in self.key]
        latest = F.max_by(F.struct(*rest), F.struct(*self.order)).alias("_latest")
        return rows.groupBy(*self.key).agg(latest).select(*self.key, "_latest.*")


class LayeredTables:
    """The tables under ``path``, which one job at a time may write and any number may read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        commits = read_if_exists(spark, f"{path}/commits", COMMIT)
        last = None if commits is None else commits.orderBy(F.desc("number")).first()
        self.number, self.batch = (last["number"], last["batch"]) if last else (0, None)
        self._layers = {name: [tuple(layer) for layer in layers] for name, layers in last["layers"].items()} if last else {}
        self._added: dict[Table, str] = {}

    def add(self, table: Table, rows: DataFrame, replace: bool = False) -> DataFrame:
        """Write the layer of ``table`` for the next commit; returns its rows. With ``replace`` no earlier layer counts then."""
        self._added[table] = self._write(table, rows)
        if replace:
            self._layers[table.name] = []
        return self._read(table, [self._added[table]])

    def rows(self, table: Table, added: bool = False) -> DataFrame:
        """All rows of the layers that count, replaced ones included; with ``added``, also those of the next commit."""
        names = [name for name, _ in self._layers.get(table.name, [])]
        return self._read(table, [*names, self._added[table]] if added else names)

    def read(self, table: Table, where: Column | None = None, added: bool = False) -> DataFrame:
        """The newest row of every key. ``where`` may test columns that rows with equal keys share."""
        rows = self.rows(table, added)
        return table.newest(rows if where is None else rows.where(where)).drop("layer")

    def stored(self, rows: DataFrame, *parts: str) -> DataFrame:
        """The same rows from a stored copy, for work that needs them several times; ``parts`` split its folders."""
        path = f"{self.path}/stored/{uuid.uuid4().hex}"
        (rows.hint("rebalance", *parts).write.partitionBy(*parts) if parts else rows.write).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def commit(self, batch: int | None = None) -> None:
        """Make the added layers count, all at once. ``batch`` numbers what the commit stands for."""
        for table, name in self._added.items():
            layers = [*self._layers.get(table.name, []), (name, 1)]
            while len(layers) >= FAN and len({commits for _, commits in layers[-FAN:]}) == 1:
                merged = table.newest(self._read(table, [name for name, _ in layers[-FAN:]]))
                layers[-FAN:] = [(self._write(table, merged), sum(commits for _, commits in layers[-FAN:]))]
            self._layers[table.name] = layers
        self.number, self.batch, self._added = self.number + 1, batch, {}
        # One row in one file, which appears whole or not at all.
        self.spark.createDataFrame([(self.number, batch, self._layers)], COMMIT).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def _write(self, table: Table, rows: DataFrame) -> str:
        name = f"{self.number + 1:012d}-{uuid.uuid4().hex[:12]}"
        rows = rows.select(*StructType.fromDDL(table.schema).names)
        rows.hint("rebalance", *table.parts).write.partitionBy(*table.parts).parquet(f"{self.path}/{table.name}/layer={name}")
        return name

    def _read(self, table: Table, names: list[str]) -> DataFrame:
        schema = f"{table.schema}, layer string"
        if not names:
            return self.spark.createDataFrame([], schema)
        base = f"{self.path}/{table.name}"
        return self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/layer={name}" for name in names])


def batch_handler(path: str, apply: Callable[[LayeredTables, DataFrame], None]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch handler that commits what ``apply(tables, batch)`` adds to the tables under ``path``.

    Batches replayed after their commit, and empty ones, are skipped.
    """
    held: list[LayeredTables] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = held[0] if held else LayeredTables(batch.sparkSession, path)
        held[:] = [tables]
        if (tables.batch is None or batch_id > tables.batch) and not batch.isEmpty():
            apply(tables, batch)
            tables.commit(batch_id)

    return handle


def bucket_of(key: str, buckets: int) -> Column:
    """The part that a key belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def among(column: str, rows: DataFrame) -> Column:
    """Whether ``column`` has one of the values it has in ``rows``; for columns of few values, such as days or buckets."""
    return F.col(column).isin([r[0] for r in rows.select(column).distinct().collect()])

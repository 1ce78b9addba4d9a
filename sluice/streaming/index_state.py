"""Keeping a current-state index exact while messages stream in.

The index must end up exactly as the batch load of all messages would build it, whatever the batch split, late sends,
re-sends and restarts. A later copy of a page can arrive in a later batch and replace an earlier copy, whose records
must then leave no trace. The same holds for landed files that change. So the state holds three tables (``operators.layers``):

* ``pages``    the latest copy of every page (type, snapshot_date, page) with the keys it lists;
* ``entries``  per page and key: the key's first row (descriptive fields and position) and last row (metrics and
  position) there, or nulls once a later copy of the page no longer lists the key;
* ``folded``   per key: first and last row over all pages, in snapshot order, with the positions they came from.

A batch reads the pages of its own days and the entries in the buckets of its keys, and writes rows of the pages and
keys that it changes. All of them count from one commit on; a batch that Spark replays after a restart is skipped if
it was committed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import normalize, records, upsert
from sluice.operators.envelopes import MESSAGE_ORDER, PAGE_KEY, explode_records, latest_copies
from sluice.operators.layers import LayeredTables, Table, among, batch_handler, bucket_of
from sluice.schemas import RANKING_COLUMNS, RANKING_INDEX_FIELDS, RANKING_METRICS, TITLE_COLUMNS, TITLE_FEEDS, TITLE_INDEX_FIELDS, TITLE_METRICS, ddl
from sluice.sources import messages as M

#: Parts of the tables that are split by key.
BUCKETS = 16


def _titles(rows: DataFrame) -> DataFrame:
    return normalize.normalize_titles(records.bind_titles(rows))


def _rankings(rows: DataFrame) -> DataFrame:
    from sluice.plans.rankings import checked_rankings

    return checked_rankings(rows)


#: Types of the columns that tell page copies apart and order them.
COPY_TYPES = {
    "type": "string", "snapshot_date": "date", "page": "int", "message_ts": "timestamp", "offset": "long", "partition": "int",
    "path": "string", "modified_at": "timestamp",
}


@dataclass(frozen=True)
class IndexSpec:
    """An index and where its pages come from.

    Of page copies that are equal in ``identity`` the greatest by ``order`` counts.
    """

    key: str
    topic: str
    types: tuple
    fields: list
    columns: list
    descriptive: list
    metrics: list
    bind: Callable[[DataFrame], DataFrame]
    constants: dict = field(default_factory=dict)
    identity: tuple = tuple(PAGE_KEY)
    order: tuple = tuple(MESSAGE_ORDER)

    def _row(self, columns: list) -> str:
        return f"struct<{ddl([(n, t) for n, t in self.fields if n in columns])}>"

    @property
    def page_columns(self) -> list[str]:
        return list(dict.fromkeys([*self.identity, *PAGE_KEY]))

    @property
    def pages(self) -> Table:
        columns = ddl([(c, COPY_TYPES[c]) for c in [*self.page_columns, *self.order]])
        schema = f"{columns}, listed array<{dict(self.fields)[self.key]}>, reason string"
        return Table("pages", schema, self.identity, ("snapshot_date",), self.order)

    @property
    def entries(self) -> Table:
        columns = ddl([(self.key, dict(self.fields)[self.key]), *[(c, COPY_TYPES[c]) for c in self.page_columns]])
        schema = f"{columns}, first_pos int, first {self._row(self.descriptive)}, last_pos int, last {self._row(self.metrics)}, bucket int"
        return Table("entries", schema, (self.key, *self.identity), ("bucket",))

    @property
    def folded(self) -> Table:
        place = "struct<type_rank: int, snapshot_date: date, page: int, pos: int, path: string>"
        schema = f"{self.key} {dict(self.fields)[self.key]}, first {self._row(self.descriptive)}, last {self._row(self.metrics)}, first_at {place}, last_at {place}, bucket int"
        return Table("folded", schema, (self.key,), ("bucket",))


TITLE_INDEX = IndexSpec(
    key="id", topic="films", types=TITLE_FEEDS, fields=TITLE_INDEX_FIELDS, columns=TITLE_COLUMNS,
    descriptive=[c for c in TITLE_COLUMNS if c != "id" and c not in TITLE_METRICS],
    metrics=TITLE_METRICS, bind=_titles,
)
RANKING_INDEX = IndexSpec(
    key="nameCode", topic="sports", types=("sport_ranking",), fields=RANKING_INDEX_FIELDS, columns=RANKING_COLUMNS,
    descriptive=["name"], metrics=RANKING_METRICS, bind=_rankings, constants={"type": "sport_ranking"},
)


#: The title index loaded from landed files, of which each counts with its latest content.
TITLE_FILES = replace(TITLE_INDEX, identity=("path",), order=("modified_at",))


def page_entries(spec: IndexSpec, copies: DataFrame, *more: str) -> DataFrame:
    """First and last row of each key within each page copy; ``more`` are further columns that tell copies apart."""
    rows = records.kept(spec.bind(explode_records(copies.select(*spec.page_columns, *more, "data"))))
    return rows.groupBy(*spec.page_columns, *more, spec.key).agg(
        F.min("pos").alias("first_pos"),
        F.min_by(F.struct(*spec.descriptive), F.col("pos")).alias("first"),
        F.max("pos").alias("last_pos"),
        F.max_by(F.struct(*spec.metrics), F.col("pos")).alias("last"),
    )


def placed_entries(spec: IndexSpec, entries: DataFrame) -> DataFrame:
    """Entries with the places of their rows in snapshot order (movies first, day, page, position) instead of the page."""
    rank = F.when(F.col("type") == "movie", 0).otherwise(1).alias("type_rank")
    path = F.col("path") if "path" in spec.identity else F.lit("").alias("path")
    place = lambda pos: F.when(F.col(pos).isNotNull(), F.struct(rank, "snapshot_date", "page", F.col(pos).alias("pos"), path))
    return entries.select(spec.key, "bucket", "first", "last", place("first_pos").alias("first_at"), place("last_pos").alias("last_at"))


def fold_placed(spec: IndexSpec, placed: DataFrame) -> DataFrame:
    """One row per key with its first and last row; nulls for a key that no page lists."""
    return placed.groupBy(spec.key, "bucket").agg(
        F.min_by("first", "first_at").alias("first"), F.max_by("last", "last_at").alias("last"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
    )


def add_copies(tables: LayeredTables, spec: IndexSpec, copies: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """Add what page copies, one per page, change to the next commit; returns the folded rows of the keys they touch.

    ``copies`` is read several times, so it should be a stored table. Copies with a ``reason`` are only noted. ``entries``
    are the ``page_entries`` of the copies if they are known already.

    A key's folded row takes in its new entries. Only keys of pages that had an earlier copy are folded anew from all
    their entries, so that the cost of a commit does not grow with the pages before it.
    """
    sent, page = F.struct(*spec.order), list(spec.identity)
    known = tables.read(spec.pages, among("snapshot_date", copies))
    before = known.select(*page, sent.alias("sent_before"), F.col("listed").alias("listed_before"))
    copies = copies.join(before, page, "left").where(F.col("sent_before").isNull() | (sent > F.col("sent_before")))
    if entries is None:
        entries = page_entries(spec, copies.where(F.col("reason").isNull()))
    else:
        entries = entries.join(copies.select(*page), page, "left_semi")
    listed = entries.groupBy(*page).agg(F.collect_list(spec.key).alias("listed"))
    pages = copies.select(*spec.page_columns, *spec.order, "listed_before", "reason").join(listed, page, "left")
    gone = F.explode(F.array_except("listed_before", F.coalesce("listed", F.array()))).alias(spec.key)
    entries = entries.unionByName(pages.select(*spec.page_columns, gone), allowMissingColumns=True).withColumn("bucket", bucket_of(spec.key, BUCKETS))

    changed = tables.add(spec.entries, entries)
    noted = tables.add(spec.pages, pages)
    touched = changed.select(spec.key).distinct()
    folded = spec.folded.newest(tables.rows(spec.folded).join(touched, spec.key, "left_semi")).drop("layer")
    replaced = known.join(noted, page, "left_semi").select(F.explode("listed").alias(spec.key)).distinct()
    if replaced.isEmpty():
        placed = folded.unionByName(placed_entries(spec, changed))
    else:
        anew = tables.read(spec.entries, among("bucket", changed), added=True).join(replaced, spec.key, "left_semi")
        placed = folded.join(replaced, spec.key, "left_anti").unionByName(placed_entries(spec, changed)).unionByName(placed_entries(spec, anew))
    return tables.add(spec.folded, fold_placed(spec, placed))


def apply_batch(tables: LayeredTables, spec: IndexSpec, batch: DataFrame) -> None:
    """Add what one micro-batch of messages changes to the next commit."""
    envelopes = M.accepted(M.decode(batch.where(F.col("topic") == spec.topic))).where(F.col("type").isin(*spec.types))
    copies = latest_copies(envelopes.select(*PAGE_KEY, *MESSAGE_ORDER, "data")).withColumn("reason", F.lit(None).cast("string"))
    add_copies(tables, spec, tables.stored(copies))


def current_index(spark: SparkSession, state: str, start_index: DataFrame, spec: IndexSpec) -> DataFrame:
    """The start index with all that the committed batches brought."""
    folded = LayeredTables(spark, state).read(spec.folded).where(F.col("first_at").isNotNull())
    folded = folded.select(spec.key, "first.*", "last.*").withColumns({c: F.lit(v) for c, v in spec.constants.items()})
    return upsert.upsert(start_index.select(*spec.columns), folded, spec.key, spec.metrics, spec.columns, "full")


def index_batch_handler(spec: IndexSpec, state: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch handler that folds micro-batches into the state at ``state``."""
    return batch_handler(state, lambda tables, batch: apply_batch(tables, spec, batch))

"""Jobs over landed JSON files: scanning, selection, quarantine and index loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.dates import utc_date
from sluice.operators import landing, normalize, records, upsert
from sluice.operators.envelopes import explode_records
from sluice.operators.layers import LayeredTables, Table
from sluice.plans import catalog, rankings
from sluice.plans.run import Run
from sluice.schemas import TITLE_COLUMNS, TITLE_FEEDS, TITLE_METRICS
from sluice.sources import landing_files as LF
from sluice.sources.tables import read_table
from sluice.streaming import index_state as IS

FILE_ORDER = ["modified_at", "path"]


def read_files(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "landed_files")


def landing_scan(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Valid envelope files with type and page from the content and the day from the name."""
    run = Run(spark, out, "landing_scan")
    dec = run.write_and_read(LF.decode(read_files(spark, tables)).drop("content"), "decoded")
    run.quarantine(dec.where(F.col("content_error").isNotNull()).select("path", F.col("content_error").alias("reason")), "files")
    ok = dec.where(F.col("content_error").isNull())
    return ok.select(
        "path", "type", "page", LF.date_in_name(F.col("name")).alias("snapshot_date"), F.size("data").alias("record_count")
    )


def landing_select(spark: SparkSession, tables: str, feed: str = "movie") -> DataFrame:
    """Files of one feed picked by name prefix across all days, with day and page read from the name."""
    files = read_files(spark, tables)
    name = LF.file_name(F.col("path"))
    picked = files.where(name.startswith(F.lit(feed)) & name.endswith(F.lit(".json")))
    pattern = rf"^({feed})_(\d{{4}}-\d{{2}}-\d{{2}})_(\d+)\.json$"
    parts = LF.parse_name(name, pattern)
    return picked.select("path", parts["name_date"].alias("snapshot_date"), F.when(parts["name_date"].isNotNull(), parts["name_page"]).alias("page"))


def _file_reasons(dec: DataFrame) -> DataFrame:
    parts = LF.parse_name(F.col("name"), LF.ENVELOPE_NAME)
    named = dec.withColumns(parts)
    reason = (
        F.when(F.col("name_date").isNull(), F.lit("bad_name"))
        .when(F.col("content_error") == "not_json", F.lit("not_json"))
        .when(F.col("content_error").isNotNull() | (F.col("type") != F.col("name_type")), F.lit("bad_envelope"))
    )
    return named.withColumn("reason", reason)


def _as_envelopes(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(
        "type", F.col("name_date").alias("snapshot_date"), "page", "path", "name", "modified_at",
        F.size("data").alias("record_count"), F.col("content").alias("envelope"),
    )


def envelope_files(files: DataFrame) -> DataFrame:
    """Valid envelope files, copies included, with the day from the name and the envelope as text."""
    return _as_envelopes(_file_reasons(LF.decode(files)))


def landing_file_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Landed files that are not valid envelope files, with the first reason that applies."""
    checked = _file_reasons(LF.decode(read_files(spark, tables)))
    return checked.where(F.col("reason").isNotNull()).select("path", "reason")


def files_to_landing(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Move landed files (copies included) into the partitioned landing table; latest copy on read."""
    run = Run(spark, out, "files_to_landing")
    checked = run.write_and_read(_file_reasons(LF.decode(read_files(spark, tables))), "decoded")
    run.quarantine(checked.where(F.col("reason").isNotNull()).select("path", "reason"), "files")
    ok = _as_envelopes(checked).drop("name")
    view = landing.landed_view(landing.append(spark, ok, run.path("landing"), ["path"]), FILE_ORDER)
    return view.select("type", "snapshot_date", "page", "path", "modified_at", "record_count")


def selected_files(files: DataFrame, prefixes) -> DataFrame:
    """Files of some feeds, told by their names alone."""
    return files.where(LF.file_name(F.col("path")).rlike(rf"^({'|'.join(prefixes)})[^/]*\.json$"))


def checked_files(files: DataFrame, types) -> DataFrame:
    """Decoded files with ``snapshot_date`` from the name; ``reason`` tells why one cannot be loaded."""
    picked = LF.decode(files).withColumn("snapshot_date", LF.date_in_name(F.col("name")))
    reason = (
        F.when(F.col("snapshot_date").isNull(), F.lit("bad_name"))
        .when(F.col("content_error").isNotNull(), F.col("content_error"))
        .when(~F.col("type").isin(*types), F.lit("bad_envelope"))
    )
    return picked.withColumn("reason", reason)


def _selected_envelopes(files: DataFrame, prefixes, types, run: Run, label: str) -> DataFrame:
    checked = run.write_and_read(checked_files(selected_files(files, prefixes), types).select("path", "type", "snapshot_date", "page", "data", "reason"), "decoded")
    run.quarantine(checked.where(F.col("reason").isNotNull()).select("path", "reason"), label)
    return explode_records(checked.where(F.col("reason").isNull()).drop("reason"))


#: What each daily load did.
LOADS = Table("loads", "load_date date, files long, rejected long, inserted long, refreshed long, documents long", ("load_date",), ("load_date",))


def load_new_files(spark: SparkSession, files: DataFrame, start_index: DataFrame, state: str) -> None:
    """Load files that no earlier run read into the title index under ``state``, one UTC date of change after the other.

    The state notes every file read with its time of change, so a file that has changed since is read again. Each date
    is one commit: the files noted, the index and the report change together, and a stopped run can be rerun. The files of
    all dates are decoded in one pass, and each date then takes its own share.
    """
    tables, spec = LayeredTables(spark, state), IS.TITLE_FILES
    read = tables.rows(spec.pages).select("path", "modified_at")
    new = selected_files(files, TITLE_FEEDS).join(read, ["path", "modified_at"], "left_anti")
    documents = tables.rows(LOADS).agg(F.max_by("documents", "load_date")).first()[0]
    documents = start_index.count() if documents is None else documents
    known = start_index.select("id", F.lit(True).alias("at_start"))
    decoded = checked_files(new, TITLE_FEEDS).withColumn("load_date", utc_date(F.col("modified_at")))
    decoded = tables.stored(decoded.select("path", "modified_at", "type", "snapshot_date", "page", "data", "reason", "load_date"))
    entries = tables.stored(IS.page_entries(spec, decoded.where(F.col("reason").isNull()), "load_date"), "load_date")
    copies = tables.stored(decoded.drop("data"), "load_date")
    days = copies.groupBy("load_date").agg(F.count("*").alias("files"), F.count("reason").alias("rejected")).collect()
    for day, n_files, n_rejected in sorted(days):
        of_day = F.col("load_date") == day
        before = spec.folded.newest(tables.rows(spec.folded).select("id", "first_at", "layer")).select("id", F.col("first_at").isNotNull().alias("had"))
        touched = IS.add_copies(tables, spec, copies.where(of_day).drop("load_date"), entries.where(of_day).drop("load_date"))
        touched = touched.select("id", F.col("first_at").isNotNull().alias("has"))
        listed = entries.where(of_day).select("id", F.lit(True).alias("listed")).distinct()
        had, has = (F.coalesce(F.col("at_start"), F.col(c), F.lit(False)) for c in ("had", "has"))
        counts = touched.join(known, "id", "left").join(before, "id", "left").join(listed, "id", "left").agg(
            F.count_if(has & ~had).alias("inserted"), F.count_if(has & had & F.col("listed")).alias("refreshed"), F.count_if(had & ~has).alias("gone")
        ).first()
        documents += counts["inserted"] - counts["gone"]
        row = (day, n_files, n_rejected, counts["inserted"], counts["refreshed"], documents)
        tables.add(LOADS, spark.createDataFrame([row], LOADS.schema))
        tables.commit()


def index_daily_loads(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Load landed film and series files into the title index day by day; one row per day tells what its run did.

    A later run with the same ``out`` reads only files that are new or changed. The index is under ``index``
    (``streaming.index_state.current_index``), and rejected files are listed there with their reason.
    """
    run = Run(spark, out, "index_daily_loads")
    load_new_files(spark, read_files(spark, tables), catalog.title_index_table(spark, tables), run.path("index"))
    return LayeredTables(spark, run.path("index")).read(LOADS).select("load_date", "files", "rejected", "inserted", "refreshed", "documents")


def catalog_current_from_files(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The title index loaded from every selected film and series file."""
    run = Run(spark, out, "catalog_current_from_files")
    recs = _selected_envelopes(read_files(spark, tables), TITLE_FEEDS, TITLE_FEEDS, run, "files")
    rows = normalize.normalize_titles(records.bind_titles(recs))
    run.quarantine(records.rejects(rows, "path", "pos"), "records")
    folded = catalog.fold_titles(records.kept(rows), order=[*catalog.SNAPSHOT_ORDER, "path"])
    new_index = upsert.upsert(catalog.title_index_table(spark, tables), folded, "id", TITLE_METRICS, TITLE_COLUMNS, "full")
    return run.write_and_read(new_index, "title_index")


def ranking_current_from_files(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The team ranking index loaded from every selected ranking file."""
    run = Run(spark, out, "ranking_current_from_files")
    recs = _selected_envelopes(read_files(spark, tables), ["sport_ranking"], ["sport_ranking"], run, "files")
    rows = rankings.checked_rankings(recs)
    run.quarantine(records.rejects(rows, "path", "pos"), "rows")
    folded = rankings.fold_rankings(records.kept(rows), order=[*rankings.RANKING_ORDER, "path"])
    return run.write_and_read(rankings.apply_rankings(rankings.ranking_index_table(spark, tables), folded), "ranking_index")

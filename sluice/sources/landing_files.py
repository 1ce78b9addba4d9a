"""Landing folders of JSON envelope files named ``<type>_<yyyy-MM-dd>_<page>.json``.

Each file holds one indented envelope. ``scan_folder`` reads such a folder
into rows ``path, content, modified_at``; the same shape is what the other
functions here take, so a table of saved files works the same way.
File names are parsed from the right: ``sport_ranking`` itself contains the
separator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.schemas import FEEDS

_TYPES = "|".join(FEEDS)
# <type>_<yyyy-MM-dd>_<digits>.json, also with a copy suffix such as " (1)" before ".json".
ENVELOPE_NAME = rf"^({_TYPES})_(\d{{4}}-\d{{2}}-\d{{2}})_(\d+)( \(\d+\))?\.json$"
#: What a browser or file manager adds to the name of a second copy.
COPY_SUFFIX = r" \(\d+\)\.json$"
ANY_DATE = r"(\d{4}-\d{2}-\d{2})"


def scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` as ``path, content, modified_at``."""
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return raw.select(
        "path", F.col("content").cast("string").alias("content"), F.col("modificationTime").alias("modified_at")
    )


def file_name(path: Column) -> Column:
    """The part of a path after the last slash."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def to_date_strict(text: Column) -> Column:
    """A yyyy-MM-dd text as a date; null unless it is a real calendar date."""
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def parse_name(name: Column, pattern: str) -> dict[str, Column]:
    """type, date and page read from a file name matching ``pattern``; nulls when it does not match."""
    ok = name.rlike(pattern)
    return {
        "name_type": F.when(ok, F.regexp_extract(name, pattern, 1)),
        "name_date": F.when(ok, to_date_strict(F.regexp_extract(name, pattern, 2))),
        "name_page": F.when(ok, F.regexp_extract(name, pattern, 3).try_cast("int")),
    }


def date_in_name(name: Column) -> Column:
    """The first yyyy-MM-dd date found in a file name, null when none is a real date."""
    return to_date_strict(F.regexp_extract(name, ANY_DATE, 1))


def decode(files: DataFrame) -> DataFrame:
    """Files with envelope headers; ``content_error`` is null, ``not_json`` or ``bad_envelope``."""
    v = J.parse(F.col("content"), files.sparkSession)
    parsed = files.select("*", file_name(F.col("path")).alias("name"), v.alias("_v"))
    data = J.array_at(F.col("_v"), "$.data")
    etype = J.field(F.col("_v"), "$.type", "string")
    page = J.strict_int(F.col("_v"), "$.page")
    out = parsed.select(
        *files.columns, "name", "_v", data.alias("data"), etype.alias("type"), page.alias("page"),
    )
    bad = F.col("data").isNull() | F.col("page").isNull() | ~F.coalesce(F.col("type").isin(*FEEDS), F.lit(False))
    error = F.when(F.col("_v").isNull(), F.lit("not_json")).when(bad, F.lit("bad_envelope"))
    return J.evaluate_once(out.withColumn("content_error", error).drop("_v"))

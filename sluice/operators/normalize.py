"""Replacement of empty strings in records.

Only a top-level value exactly equal to "" is replaced; nulls, blanks such as
" ", arrays and their elements stay as sent. Dates are defaulted before any
date cast, since casting "" to a date fails under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.schemas import DEFAULT_EMPTY_DATE, DEFAULT_EMPTY_TEXT, TITLE_DATE_FIELDS, TITLE_TEXT_FIELDS


def replace_empty(df: DataFrame, columns, value: str) -> DataFrame:
    present = [c for c in columns if c in df.columns]
    return df.withColumns(
        {c: F.when(F.col(c) == F.lit(""), F.lit(value)).otherwise(F.col(c)) for c in present}
    )


def default_empty_dates(df: DataFrame, columns=TITLE_DATE_FIELDS, value: str = DEFAULT_EMPTY_DATE) -> DataFrame:
    return replace_empty(df, columns, value)


def default_empty_strings(df: DataFrame, columns=TITLE_TEXT_FIELDS, value: str = DEFAULT_EMPTY_TEXT) -> DataFrame:
    return replace_empty(df, columns, value)


def normalize_titles(df: DataFrame) -> DataFrame:
    return default_empty_strings(default_empty_dates(df))

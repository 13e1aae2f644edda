"""Shared views of the bulk municipality dump: dated, flat and clean records."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.dates import parse_run_date, spellings, to_run_date
from geoloom.operators.columns import clean_columns, flatten
from geoloom.sources.tables import municipality_records

DELIVERY_COLUMNS = ("run_date", "delivery_file", "landed_at")


def dated(df: DataFrame, col: str = "run_date", out: str = "run_day") -> DataFrame:
    """Add the DATE a run-date string names (null when it names none)."""
    return df.withColumn(out, parse_run_date(F.col(col)))


def valid_dated(df: DataFrame, col: str = "run_date", out: str = "run_day") -> DataFrame:
    """Rows whose run date names a real date, with that date added."""
    return dated(df, col, out).where(F.col(out).isNotNull())


def on_day(df: DataFrame, day: str | _dt.date, col: str = "run_date") -> DataFrame:
    """Rows whose run date denotes ``day``, padded or not.

    The filter is an ``IN`` list of the accepted spellings, which Parquet
    pushes down to row-group statistics instead of parsing every row's date.
    """
    d = to_run_date(day)
    return df.where(F.col(col).isin(spellings(d)))


def flat_clean(df: DataFrame) -> DataFrame:
    """Flatten nested structs to ``parent_child`` columns and clean every name."""
    return clean_columns(flatten(df))

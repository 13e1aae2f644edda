"""The bulk-dump pipeline: flatten, clean, land, expose raw days, publish bronze.

The municipality dump arrives as nested records. These jobs take it through the
same stages as the REST feed: flat and clean columns, append-only dated
landing, a raw table per day and a deduplicated, date-stamped bronze snapshot.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.dates import to_run_date
from geoloom.operators.columns import distinct_rows, stamp_ingestion_date
from geoloom.plans.records import DELIVERY_COLUMNS, flat_clean, on_day, valid_dated
from geoloom.session import new_run_root
from geoloom.sinks import landing
from geoloom.sources.tables import municipality_records, state_records

SYSTEM = "geo"
TABLE = "municipios"


def flatten_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dump row with nested objects expanded into ``parent_child`` columns."""
    from geoloom.operators.columns import flatten

    return flatten(municipality_records(spark, data_dir))


def clean_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flattened dump under clean column names."""
    return flat_clean(municipality_records(spark, data_dir))


def distinct_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dump with rows equal in every column (nested and array ones too) collapsed."""
    return distinct_rows(municipality_records(spark, data_dir))


def stamp_ingestion_date_query(spark: SparkSession, data_dir: str,
                               run_date: str = "2025-10-15") -> DataFrame:
    """Every state snapshot row with the run date appended as ``ingestion_date``."""
    return stamp_ingestion_date(state_records(spark, data_dir), run_date)


def flat_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat, clean dump rows of valid run dates with their ``run_day``, delivery columns dropped."""
    df = valid_dated(municipality_records(spark, data_dir))
    return flat_clean(df).drop(*DELIVERY_COLUMNS)


def land_dump(spark: SparkSession, data_dir: str, root: str) -> list[landing.LandedFile]:
    """Land every valid run date's flat records in one append-only write job.

    Rows whose run date names no real date are rejected before the write.
    Returns the files written.
    """
    return landing.land_by_day(flat_batches(spark, data_dir), "run_day", root, SYSTEM, TABLE)


def read_landing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per landed day directory, reading the landing root back."""
    base = landing.table_root(root, SYSTEM, TABLE)
    return (spark.read.parquet(base)
            .groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"),
                    F.col("day").cast("int"), "rows"))


def land_parquet_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each run date's flat records under zero-padded day directories; count them back."""
    root = new_run_root(spark, "land")
    land_dump(spark, data_dir, root)
    return read_landing_counts(spark, root)


def _day_batch(spark: SparkSession, data_dir: str, day: _dt.date) -> DataFrame:
    df = on_day(municipality_records(spark, data_dir), day)
    return flat_clean(df).drop(*DELIVERY_COLUMNS)


def land_day(spark: SparkSession, data_dir: str, root: str, day: str | _dt.date) -> str:
    """Land one run date's flat dump records; returns the day directory."""
    d = to_run_date(day)
    return landing.land_batch(_day_batch(spark, data_dir, d), root, SYSTEM, TABLE, d)


def raw_day_table_query(spark: SparkSession, data_dir: str, day: str = "2025-11-05") -> DataFrame:
    """Land one day twice and expose the day directory as ``raw.municipios``: every row twice."""
    root = new_run_root(spark, "raw")
    directory = land_day(spark, data_dir, root, day)
    land_day(spark, data_dir, root, day)
    return landing.register_raw_table(spark, directory, TABLE)


def publish_day(spark: SparkSession, data_dir: str, root: str, day: str | _dt.date) -> str:
    """Land one day, register its raw table and replace bronze with its snapshot."""
    d = to_run_date(day)
    directory = land_day(spark, data_dir, root, d)
    raw = landing.register_raw_table(spark, directory, TABLE)
    return landing.replace_snapshot(landing.bronze_snapshot(raw, d), root, TABLE)


def bulk_dump_to_bronze_query(spark: SparkSession, data_dir: str,
                              day: str = "2025-10-15") -> DataFrame:
    """Land one day of the dump, expose it raw and publish its deduplicated bronze snapshot."""
    root = new_run_root(spark, "bronze")
    version = publish_day(spark, data_dir, root, day)
    return spark.read.parquet(version)


def replace_snapshot_query(spark: SparkSession, data_dir: str,
                           first: str = "2025-10-14", second: str = "2025-10-15") -> DataFrame:
    """Publish two days in turn to one bronze table; only the second remains."""
    root = new_run_root(spark, "replace")
    publish_day(spark, data_dir, root, first)
    publish_day(spark, data_dir, root, second)
    return spark.table(f"bronze.{TABLE}")


def bronze_history_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, date-stamped snapshots of every valid run date at once."""
    batches = flat_batches(spark, data_dir).withColumnRenamed("run_day", "ingestion_date")
    return distinct_rows(batches)


def bronze_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze history: one partition per ingestion_date, written with dynamic overwrite."""
    root = new_run_root(spark, "history")
    directory = f"{root}/bronze_history/{TABLE}"
    landing.write_history(bronze_history_frame(spark, data_dir), directory)
    return spark.read.parquet(directory)


def compact_landing_day(spark: SparkSession, directory: str, root: str) -> DataFrame:
    """Expose a landed day of the dump as its raw table, rewrite the day into fewer files and return its rows."""
    landing.register_raw_table(spark, directory, TABLE)
    return landing.compact_day(spark, directory, root, TABLE, in_place=True)

"""Readers for the feed's tables, one Parquet dataset per name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame (columns are pruned at the scan)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def municipality_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-dump municipality records, one row per delivered record."""
    return read_table(spark, data_dir, "municipality_records")


def state_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily state snapshots as delivered."""
    return read_table(spark, data_dir, "state_records")


def endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """REST endpoints to fetch."""
    return read_table(spark, data_dir, "endpoints")


def fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fetch log: one row per HTTP attempt with its response."""
    return read_table(spark, data_dir, "fetches")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing of landed Parquet files."""
    return read_table(spark, data_dir, "landing_files")


def task_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduler task attempts."""
    return read_table(spark, data_dir, "task_runs")


def place_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text place names from partner systems."""
    return read_table(spark, data_dir, "place_mentions")

"""Incremental keyed merge: fold one date at a time into a current table.

The current table lives in version folders ``<table>/v=<n>``; version ``n``
holds the state after merging the first ``n`` dates, and a commit log
``<table>/_merged`` lists every merged date with its version. Merging a date:

1. reads the latest committed version (the previous state),
2. upserts the date's chosen row per id where it is newer than the stored one,
   widens first_seen / last_seen, and marks ids absent from the latest merged
   date as deleted, so dates may arrive in any order,
3. writes the new state to a fresh version folder (readers keep using the
   previous version until it is complete), then appends the date to the log.

A date already in the log is skipped, so merging twice changes nothing, and a
stopped run resumes at the first date not in the log. Each merge is a full
outer join of the previous state with one date's rows on ``id``. A table's
first load may come from :func:`start_table`, which stores a state computed
from many dates at once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.session import path_exists


def merged_dates(spark: SparkSession, table_dir: str) -> DataFrame | None:
    log = f"{table_dir}/_merged"
    return spark.read.parquet(log) if path_exists(spark, log) else None


def current_version(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest committed state, or None before the first merge."""
    log = merged_dates(spark, table_dir)
    if log is None:
        return None
    v = log.agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{table_dir}/v={v}")


def _commit(spark: SparkSession, table_dir: str, days: list[_dt.date], version: int) -> None:
    """Log dates as merged, all in one file, so that either all of them count or none."""
    spark.createDataFrame([(day, version) for day in days], "day date, version int").coalesce(1) \
        .write.mode("append").parquet(f"{table_dir}/_merged")


def start_table(spark: SparkSession, table_dir: str, state: DataFrame, days: list[_dt.date]) -> None:
    """Store the state after ``days`` as the first version of a table that has none."""
    if merged_dates(spark, table_dir) is not None:
        raise ValueError(f"{table_dir} already holds a current table")
    state.write.mode("overwrite").parquet(f"{table_dir}/v=1")
    _commit(spark, table_dir, days, 1)


def merge_day(spark: SparkSession, table_dir: str, day: _dt.date, chosen: DataFrame) -> bool:
    """Merge one date's chosen rows (one per id, record columns) into the current table.

    Returns False when the date was merged before (nothing is written).
    """
    log = merged_dates(spark, table_dir)
    if log is not None and log.where(F.col("day") == F.lit(day)).limit(1).count() > 0:
        return False
    version, latest = (1, day) if log is None else log.agg(F.max("version") + 1, F.greatest(F.max("day"), F.lit(day))).first()
    cols, d = chosen.columns, F.lit(day)
    new = chosen.select(*[F.col(c).alias(f"n_{c}") for c in cols])
    prev = current_version(spark, table_dir)
    if prev is None:
        prev = chosen.limit(0).select("*", *[F.lit(None).cast("date").alias(c) for c in ("first_seen", "last_seen")])
    j = prev.join(new, prev["id"] == new["n_id"], "full_outer")
    present = F.col("n_id").isNotNull()
    newer = present & (F.col("last_seen").isNull() | (F.col("last_seen") < d))
    last_seen = F.when(present, F.greatest("last_seen", d)).otherwise(F.col("last_seen"))
    state = j.select(
        *[F.when(newer, F.col(f"n_{c}")).otherwise(F.col(c)).alias(c) for c in cols],
        F.when(present, F.least("first_seen", d)).otherwise(F.col("first_seen")).alias("first_seen"),
        last_seen.alias("last_seen"), (last_seen < F.lit(latest)).alias("is_deleted"))
    state.write.mode("overwrite").parquet(f"{table_dir}/v={version}")
    _commit(spark, table_dir, [day], version)
    return True


def merge_days(spark: SparkSession, table_dir: str, days_rows: DataFrame, day_col: str = "run_day",
               days: list[_dt.date] | None = None) -> DataFrame:
    """Merge every date of ``days_rows`` (chosen rows per id and date) oldest first; return the state.

    Dates already merged are skipped, so a rerun after a stop continues with
    the first unmerged date.
    """
    if days is None:
        days = sorted(r[0] for r in days_rows.select(day_col).distinct().collect())
    log = merged_dates(spark, table_dir)
    merged = set() if log is None else {r.day for r in log.select("day").collect()}
    for day in (d for d in days if d not in merged):
        merge_day(spark, table_dir, day,
                  days_rows.where(F.col(day_col) == F.lit(day)).drop(day_col))
    return current_version(spark, table_dir)

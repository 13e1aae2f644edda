"""Forecasting the failure of an endpoint's first fetch run on a date.

The estimate for (endpoint, date) uses only runs of earlier dates: the
endpoint's share of failed first runs, shrunk toward the share of failed runs
over all endpoints on earlier dates with the weight of ``PRIOR_RUNS`` runs.
Cumulative counts come from windows over one row per (endpoint, date) and one
row per date, both bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoloom.functions.dates import parse_run_date
from geoloom.sources.rest import replay_runs
from geoloom.sources.tables import fetches

# Weight of the all-endpoint prior, in runs.
PRIOR_RUNS = 4.0
# How many of the latest dates are forecast.
TARGET_DATES = 10


def fetch_failure_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """p_fail for each endpoint on each of the last dates, from earlier history only."""
    runs = replay_runs(fetches(spark, data_dir)).withColumn("day", parse_run_date(F.col("run_date")))
    runs = runs.where(F.col("day").isNotNull())
    per_day = runs.groupBy("endpoint_id", "day").agg(
        F.min_by(~F.col("ok"), F.struct("first_requested_at", "run_no")).cast("int").alias("first_failed"),
        F.count(F.lit(1)).alias("runs"),
        F.sum((~F.col("ok")).cast("long")).alias("failed_runs"))
    w = Window.partitionBy("endpoint_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    hist = per_day.select(
        "endpoint_id", "day", "first_failed",
        F.coalesce(F.sum("first_failed").over(w), F.lit(0)).alias("e_fail"),
        F.coalesce(F.count(F.lit(1)).over(w), F.lit(0)).alias("e_days"))
    daily = per_day.groupBy("day").agg(F.sum("runs").alias("r"), F.sum("failed_runs").alias("f"))
    wg = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prior = daily.select("day", F.sum("f").over(wg).alias("g_fail"), F.sum("r").over(wg).alias("g_runs"))
    wd = Window.orderBy(F.desc("day"))
    last = daily.select("day", F.row_number().over(wd).alias("_rank")).where(
        F.col("_rank") <= TARGET_DATES).drop("_rank")
    p0 = F.coalesce(F.col("g_fail") / F.col("g_runs"), F.lit(0.5))
    p = (F.col("e_fail") + PRIOR_RUNS * p0) / (F.col("e_days") + F.lit(PRIOR_RUNS))
    # both sides hold one row per calendar day
    return (hist.join(F.broadcast(last), "day").join(F.broadcast(prior), "day")
            .select("endpoint_id", F.col("day").alias("run_date"),
                    F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)).alias("p_fail")))


def forecast_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of the forecast and of the all-endpoint prior, on the forecast targets."""
    runs = replay_runs(fetches(spark, data_dir)).withColumn("day", parse_run_date(F.col("run_date")))
    runs = runs.where(F.col("day").isNotNull())
    labels = runs.groupBy("endpoint_id", "day").agg(
        F.min_by(~F.col("ok"), F.struct("first_requested_at", "run_no")).cast("double").alias("y"))
    daily = runs.groupBy("day").agg(F.count(F.lit(1)).alias("r"), F.sum((~F.col("ok")).cast("long")).alias("f"))
    wg = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    base = daily.select("day", (F.sum("f").over(wg) / F.sum("r").over(wg)).alias("b"))
    f = fetch_failure_forecast_query(spark, data_dir).withColumnRenamed("run_date", "day")
    j = f.join(labels, ["endpoint_id", "day"]).join(base, "day")
    return j.agg(F.avg((F.col("p_fail") - F.col("y")) ** 2).alias("mse"),
                 F.avg((F.coalesce("b", F.lit(0.5)) - F.col("y")) ** 2).alias("baseline_mse"))

"""The scheduler's task log: instances, reruns, daily status, failures and durations.

A task instance is (ds, task_id); its final try is the greatest
(try_number, started_at, run_id). It is found with one combining ``max`` over
a struct, so an instance with many tries is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.sources.rest import replay_runs
from geoloom.sources.tables import fetches, task_runs

# Quantile accuracy for percentile_approx: relative rank error is 1/accuracy.
QUANTILE_ACCURACY = 10_000


def seconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def first_line(text: Column) -> Column:
    return F.regexp_extract(text, r"^([^\r\n]*)", 1)


def instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per task instance with its final try and summary figures."""
    t = task_runs(spark, data_dir)
    order = F.struct("try_number", "started_at", "run_id")
    err = F.when(F.col("error").isNotNull(), F.struct(order.alias("o"), F.col("error").alias("e")))
    return t.groupBy("ds", "task_id").agg(
        F.count(F.lit(1)).alias("tries"),
        F.max(F.struct(order.alias("o"), F.col("state").alias("state"),
                       F.col("endpoint_id").alias("endpoint_id"),
                       F.col("error").alias("error"))).alias("_final"),
        F.max(err).alias("_last_err"),
        F.min("started_at").alias("first_started"),
        F.max("ended_at").alias("_max_end"),
        F.max(F.col("ended_at").isNull()).alias("_open"),
        F.sum(F.when(F.col("ended_at").isNotNull(),
                     seconds_between(F.col("started_at"), F.col("ended_at")))).alias("busy_seconds"),
        F.first("dag_id").alias("dag_id"),
    )


def task_instance_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tries, final state, wall span and busy time of every task instance."""
    i = instances(spark, data_dir)
    return i.select(
        "ds", "task_id", F.col("tries").cast("int").alias("tries"),
        F.col("_final.state").alias("final_state"), "first_started",
        F.when(~F.col("_open"), F.col("_max_end")).alias("last_ended"),
        F.coalesce("busy_seconds", F.lit(0.0)).alias("busy_seconds"),
        (F.col("tries") > 1).alias("retried"))


def instances_to_rerun_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task instances whose final try did not succeed or never finished."""
    i = instances(spark, data_dir).where(F.col("_final.state") != "success")
    last_error = F.coalesce(F.col("_final.error"), F.col("_last_err.e"))
    return i.select("ds", "task_id", F.col("_final.state").alias("final_state"),
                    F.col("tries").cast("int").alias("tries"),
                    F.col("_final.endpoint_id").alias("endpoint_id"),
                    first_line(last_error).alias("last_error"))


def daily_run_status_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scheduled day: instances by final state, first start, last end and completeness."""
    i = instances(spark, data_dir)
    state = F.col("_final.state")
    return i.groupBy("ds").agg(
        F.count(F.lit(1)).alias("instances"),
        F.sum((state == "success").cast("long")).alias("succeeded"),
        F.sum((state == "failed").cast("long")).alias("failed"),
        F.sum((state == "upstream_failed").cast("long")).alias("upstream_failed"),
        F.sum((state == "running").cast("long")).alias("running"),
        F.min("first_started").alias("first_started"),
        F.max("_max_end").alias("last_ended"),
        F.min(state == "success").alias("complete"))


def error_classes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task failures grouped by the error class in the first line of their message."""
    t = task_runs(spark, data_dir).where(F.col("error").isNotNull())
    line = first_line(F.col("error"))
    cls = F.trim(F.when(F.instr(line, ":") > 0, F.substring_index(line, ":", 1)).otherwise(line))
    return t.withColumn("error_class", cls).groupBy("error_class").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("ds", "task_id").alias("instances"),
        F.count_distinct("endpoint_id").alias("endpoints"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"))


def task_duration_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact try counts and approximate p50/p90/p99 run times per task family."""
    t = task_runs(spark, data_dir).where(F.col("ended_at").isNotNull())
    fam = F.regexp_replace("task_id", "_[0-9]+$", "")
    q = t.withColumn("family", fam).groupBy("family").agg(
        F.count(F.lit(1)).alias("tries"),
        F.percentile_approx(seconds_between(F.col("started_at"), F.col("ended_at")),
                            [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"))
    return q.select("family", "tries", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def fetch_vs_task_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoint-days where the scheduler's ingest outcome and the fetch log disagree."""
    i = instances(spark, data_dir).where(F.col("_final.endpoint_id").isNotNull())
    task = i.groupBy(F.col("_final.endpoint_id").alias("endpoint_id"), "ds").agg(
        F.max(F.col("_final.state") == "success").alias("task_ok"))
    runs = replay_runs(fetches(spark, data_dir))
    fetch = runs.groupBy("endpoint_id", F.col("run_date").alias("ds")).agg(F.max("ok").alias("fetch_ok"))
    j = task.join(fetch, ["endpoint_id", "ds"], "full_outer")
    return j.where(F.col("task_ok").isNull() | F.col("fetch_ok").isNull()
                   | (F.col("task_ok") != F.col("fetch_ok"))).select(
        "endpoint_id", "ds", "task_ok", "fetch_ok")

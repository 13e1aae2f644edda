"""What the API delivered, held against the days it should have covered and against the bulk dump."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoloom.functions.dates import to_run_date
from geoloom.functions.json import integer_field
from geoloom.functions.names import nfc_trimmed
from geoloom.plans.ingest import endpoint_runs, parse_runs
from geoloom.plans.records import valid_dated
from geoloom.sources.tables import endpoints, fetches, municipality_records


def backfill_gaps(spark: SparkSession, data_dir: str, first_day: str | _dt.date) -> DataFrame:
    """Each active endpoint's longest stretches of days without landed data.

    Days count from ``first_day``, or from the day the endpoint was added if that is
    later, to the last run date in the fetch log. ``requested_days`` are those of a
    stretch on which the endpoint was requested at all.
    """
    requested = valid_dated(fetches(spark, data_dir)).select("endpoint_id", F.col("run_day").alias("day")).distinct()
    last_day = requested.agg(F.max("day")).first()[0]
    start = F.greatest(F.lit(to_run_date(first_day)), F.to_date("added_at"))
    active = endpoints(spark, data_dir).where("active").groupBy("endpoint_id").agg(F.min(start).alias("start"))
    expected = active.where(F.col("start") <= F.lit(last_day)).select(
        "endpoint_id", F.explode(F.sequence("start", F.lit(last_day).cast("date"))).alias("day"))

    runs = endpoint_runs(spark, data_dir).join(active, "endpoint_id", "left_semi")
    landed = parse_runs(runs).outcomes.where("outcome = 'landed'").select("endpoint_id", F.col("run_day").alias("day"))
    missed = expected.join(landed, ["endpoint_id", "day"], "left_anti").join(
        requested.withColumn("requested", F.lit(1)), ["endpoint_id", "day"], "left")
    # Consecutive days less their rank are one date; an endpoint has one row per calendar day at most.
    rank = F.row_number().over(Window.partitionBy("endpoint_id").orderBy("day"))
    return missed.withColumn("stretch", F.date_sub("day", rank)).groupBy("endpoint_id", "stretch").agg(
        F.min("day").alias("gap_from"), F.max("day").alias("gap_to"), F.count("day").cast("int").alias("days"),
        F.count("requested").cast("int").alias("requested_days")).drop("stretch")


def backfill_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates to fetch again: stretches without landed data since daily runs began on 1 October 2025."""
    return backfill_gaps(spark, data_dir, "2025-10-01")


def api_vs_dump_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities that only the API or only the dump has on a run date, or that the two name differently.

    Names are compared in Unicode NFC without surrounding white space; case and accents count.
    """
    batches = parse_runs(endpoint_runs(spark, data_dir).where("table_name = 'municipios'"))
    landed = batches.outcomes.where("outcome = 'landed'").select("fetch_id")
    fetched = batches.records.join(landed, "fetch_id", "left_semi").select(
        "run_day", integer_field(F.col("record"), "id").alias("id"),
        F.try_variant_get("record", "$.nome", "string").alias("nome")).where("id is not null")
    dumped = valid_dated(municipality_records(spark, data_dir)).select("run_day", "id", "nome")

    # The same names come day after day and twice a day, so rows are reduced before names are cleaned.
    sides = fetched.distinct().withColumn("api", F.lit(True)).unionByName(dumped.distinct().withColumn("api", F.lit(False)))
    name = F.when(F.col("nome").isNotNull(), F.coalesce(nfc_trimmed("nome"), F.lit("")))
    names = lambda own: F.sort_array(F.collect_set(F.when(own, F.col("name"))))
    found = sides.withColumn("name", name).groupBy(F.col("run_day").alias("run_date"), "id").agg(
        F.bool_or("api").alias("in_api"), F.bool_or(~F.col("api")).alias("in_dump"),
        names(F.col("api")).alias("api_names"), names(~F.col("api")).alias("dump_names"))
    both_named = (F.size("api_names") > 0) & (F.size("dump_names") > 0)
    issue = (F.when(~F.col("in_dump"), "missing_in_dump").when(~F.col("in_api"), "missing_in_api")
             .when(both_named & ~F.arrays_overlap("api_names", "dump_names"), "name_differs"))
    return found.withColumn("issue", issue).where("issue is not null").select(
        "run_date", "id", "issue", "api_names", "dump_names")

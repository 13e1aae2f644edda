"""The REST ingestion pipeline and its batch-level reports.

Endpoint runs (replayed from the fetch log under the retry policy) deliver
bodies; bodies become records, records become flat clean leaves, and every
batch gets a verdict before anything is written. Accepted batches land as
Snappy Parquet under ``geo/<table>/year=/month=/day=``, one write job per
landing table; raw tables and bronze snapshots are built per day from there.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.dates import parse_run_date, spellings, to_run_date
from geoloom.functions.json import integer_field, store_whole_variants, top_level_keys
from geoloom.operators.batches import (
    MALFORMED_SHAPES,
    LandingSchema,
    batch_verdicts,
    collisions,
    column_stats,
    data_type,
    landing_schemas,
    merged_stats,
    parse_batches,
    with_spelling,
)
from geoloom.session import new_run_root, path_exists, shared_dir
from geoloom.sinks import landing
from geoloom.sources.rest import (
    DEFAULT_POLICY,
    RetryPolicy,
    Transport,
    answers_of,
    fetch_and_store,
    replay_runs,
    request_url,
    small_shuffle_reads,
    spread,
    table_name_of,
)
from geoloom.sources.tables import endpoints, fetches

log = logging.getLogger(__name__)

SYSTEM = "geo"
KEYS = ["fetch_id"]
#: Landing jobs that run side by side; each writes the days of a table that share a schema.
WRITES_AT_ONCE = 4


# --- bodies of single fetches -------------------------------------------------

def ok_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetch with status 200: fetch_id, endpoint_id, run_date, body."""
    return (fetches(spark, data_dir).where(F.col("status_code") == 200)
            .select("fetch_id", "endpoint_id", "run_date", "body"))


def checked_bodies(bodies: DataFrame, root: str) -> DataFrame:
    """Verdict of every fetched batch, stored under ``root`` with the names of offending columns."""
    spark = bodies.sparkSession
    batch_verdicts(parse_batches(spread(bodies.select("fetch_id", "body"), "fetch_id")), KEYS).write.parquet(f"{root}/verdicts")
    return spark.read.parquet(f"{root}/verdicts")


def json_records_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every ok body: its index, integer id and key count.

    Bodies that are not records (invalid JSON, a top-level scalar, an array
    with a non-object element) give no rows; they are reported with their
    fetch_id and reason under the run's ``rejected`` folder.
    """
    root = new_run_root(spark, "records")
    parsed = parse_batches(spread(ok_bodies(spark, data_dir).select("fetch_id", "body"), "fetch_id"))
    parsed.select("fetch_id", "shape", F.col("record_index").cast("int"),
                  integer_field(F.col("record"), "id").alias("record_id"),
                  F.size(top_level_keys(F.col("record"))).alias("n_keys")).write.parquet(f"{root}/records")
    stored = spark.read.parquet(f"{root}/records")
    stored.where(F.col("shape").isin(*MALFORMED_SHAPES)).select("fetch_id", F.col("shape").alias("reason")).write.parquet(
        f"{root}/rejected")
    return stored.where("record_index is not null").drop("shape")


def validate_batch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict, record count and column count of every fetched ok batch.

    The run's ``verdicts`` folder also names the colliding or dotted columns of each rejected batch.
    """
    checked = checked_bodies(ok_bodies(spark, data_dir), new_run_root(spark, "checked"))
    return checked.select("fetch_id", "verdict", "n_rows", "n_columns")


def column_name_collisions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose key paths collide after flattening and cleaning."""
    parsed = parse_batches(spread(ok_bodies(spark, data_dir).select("fetch_id", "body"), "fetch_id"))
    return collisions(parsed, KEYS).withColumn("record_index", F.col("record_index").cast("int"))


def _with_tables(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    tables = endpoints(spark, data_dir).select(
        "endpoint_id", table_name_of(F.col("path")).alias("table_name"))
    return df.join(tables, "endpoint_id", "left")


def infer_records_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union schema of every landing table over all fetched records: type and fill per column."""
    parsed = parse_batches(_with_tables(spark, data_dir, spread(ok_bodies(spark, data_dir), "fetch_id")).select("table_name", "body"))
    return column_stats(parsed, ["table_name"]).select("table_name", "column", data_type().alias("data_type"), "non_null")


def quarantine_bad_payloads(spark: SparkSession, data_dir: str, root: str, ingested: DataFrame | None = None) -> DataFrame:
    """Write every rejected ok body, unchanged, with its reason to ``<root>/quarantine``.

    Returns one row per quarantined body. Accepted bodies are not touched here;
    :func:`ingest` lands them. With its result as ``ingested``, bodies that it has
    checked are not parsed again, only those that no run with a real date ended with.
    """
    own = f"{root}/{uuid.uuid4().hex}"
    bodies = ok_bodies(spark, data_dir)
    if ingested is None:
        verdicts = checked_bodies(bodies, own).select("fetch_id", "verdict")
    else:
        known = ingested.where("verdict is not null").select("fetch_id", "verdict")
        # Stored lists of ids have a known size, so Spark need not shuffle the bodies to join them.
        bodies.select("fetch_id").join(known, "fetch_id", "left_anti").distinct().write.parquet(f"{own}/unchecked")
        unchecked = bodies.join(spark.read.parquet(f"{own}/unchecked"), "fetch_id", "left_semi")
        verdicts = checked_bodies(unchecked, own).select("fetch_id", "verdict").union(known).dropDuplicates(["fetch_id"])
    verdicts.where("verdict != 'accepted'").select(
        "fetch_id", F.regexp_replace("verdict", "^rejected_", "").alias("reason")).write.parquet(f"{own}/rejected")
    out = bodies.join(spark.read.parquet(f"{own}/rejected"), "fetch_id")
    out.write.mode("append").partitionBy("reason").parquet(f"{root}/quarantine")
    q = spark.read.parquet(f"{root}/quarantine")
    return q.select("fetch_id", "endpoint_id", "run_date", "reason",
                    F.octet_length("body").cast("long").alias("body_bytes"))


def quarantine_bad_payloads_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route unusable bodies to a quarantine folder, land the accepted ones, list the rejects."""
    root = new_run_root(spark, "quarantine")
    return quarantine_bad_payloads(spark, data_dir, root, ingest(spark, data_dir, root))


# --- endpoint runs --------------------------------------------------------------

def endpoint_runs(spark: SparkSession, data_dir: str, *days: str | _dt.date) -> DataFrame:
    """Every endpoint run, or those of some days, with its table name, run day and final body.

    Runs never cross run dates, so the choice of days reaches the scan.
    """
    attempts = fetches(spark, data_dir)
    if days:
        attempts = attempts.where(F.col("run_date").isin([s for d in days for s in spellings(to_run_date(d))]))
    return _with_tables(spark, data_dir, replay_runs(spread(attempts, "endpoint_id", "run_date"))).withColumn("run_day", parse_run_date(F.col("run_date")))


@dataclass
class Batches:
    """Endpoint runs whose bodies were parsed once and stored.

    ``records`` has one row per record, or one for a run without records, and lies in
    one directory per landing table, so landing a table reads its own records only.
    ``outcomes`` has one row per run, with the verdict on its body if that was read.
    """

    records: DataFrame
    outcomes: DataFrame

    def on(self, outcomes: DataFrame) -> Batches:
        """The same records with only some of the runs to land."""
        return Batches(self.records, outcomes)


def parse_runs(runs: DataFrame) -> Batches:
    """Parse and store the responses of endpoint runs, and work out each run's outcome.

    Outcomes, first match: invalid_run_date, http_error, empty, malformed,
    name_collision, landed. The stored records stand for the responses of the GETs,
    which are thus made once however often they are read.
    """
    spark, stored = runs.sparkSession, new_run_root(runs.sparkSession, "responses")
    store_whole_variants(spark)
    usable = F.col("ok") & F.col("run_day").isNotNull()
    parsed = parse_batches(runs.withColumn("body", F.when(usable, F.col("body"))))
    parsed.write.partitionBy("table_name").parquet(stored)
    records = spark.read.schema(parsed.schema).parquet(stored)
    keys = ["fetch_id", "endpoint_id", "run_date", "run_no", "table_name", "run_day", "attempts", "ok"]
    outcome = (
        F.when(F.col("run_day").isNull(), F.lit("invalid_run_date"))
        .when(~F.col("ok"), F.lit("http_error"))
        .when(F.col("shape").isin(*MALFORMED_SHAPES), F.lit("malformed"))
        .when(F.col("n_leaves") == 0, F.lit("empty"))
        .when(F.col("verdict") == "rejected_collision", F.lit("name_collision"))
        .when(F.col("verdict") == "accepted", F.lit("landed"))
        .otherwise(F.lit("empty"))
    )
    outcomes = batch_verdicts(records, keys).select(
        "endpoint_id", "run_date", "run_no", "table_name", outcome.alias("outcome"), "attempts",
        F.when(outcome == "landed", F.col("n_rows")).otherwise(F.lit(0)).cast("long").alias("rows_landed"),
        "fetch_id", "run_day", F.when(outcome == "name_collision", F.col("offending")).alias("offending"),
        F.when(usable, F.col("verdict")).alias("verdict"))
    with small_shuffle_reads(records):
        return Batches(records, outcomes.checkpoint(eager=True))


@dataclass
class Landing:
    """Files that a call landed and the errors of tables that failed, by landing table."""

    files: dict[str, list[landing.LandedFile]]
    errors: dict[str, Exception]

    def check(self) -> Landing:
        """Raise the errors of all failed tables together, once the others are done."""
        if self.errors:
            raise ExceptionGroup("some tables were not landed", [*self.errors.values()])
        return self


def land_accepted(batches: Batches, root: str, each_day: bool = True) -> Landing:
    """Land the records of every landed run.

    With ``each_day`` each day has the column types of its own records, and days of
    a table that share a schema are written together; else a table is written in one
    job under the types of all its records. A column null in every record is not
    written. A table that fails does not stop the others.
    """
    landed = batches.outcomes.where(F.col("outcome") == "landed").select("fetch_id")
    records = batches.records.where("record_index is not null").join(landed, "fetch_id", "left_semi")

    def land(schema: LandingSchema) -> list[landing.LandedFile]:
        rows = records.where(F.col("table_name") == schema.table)
        if schema.days:
            rows = rows.where(F.col("run_day").isin(*schema.days))
        counted = rows.select(F.col("run_day").alias(landing.DAY))
        if any(c.spelled for c in schema.columns):
            rows = with_spelling(rows, KEYS, schema.columns)
        columns = [c.expr() for c in schema.columns]
        return landing.land_by_day(rows.select(*columns, F.col("run_day").alias(landing.DAY)), landing.DAY, root, SYSTEM, schema.table,
                                   counted=counted)

    def attempt(schema: LandingSchema) -> list[landing.LandedFile] | Exception:
        try:
            return land(schema)
        except Exception as error:
            log.exception("landing %s failed", schema.table)
            return error

    done = Landing({}, {})
    with small_shuffle_reads(batches.records), ThreadPool(WRITES_AT_ONCE) as pool:
        schemas = landing_schemas(column_stats(records, ["table_name", "run_day"] if each_day else ["table_name"]))
        for schema, found in zip(schemas, pool.map(attempt, schemas), strict=True):
            if isinstance(found, Exception):
                done.errors[schema.table] = found
            else:
                done.files.setdefault(schema.table, []).extend(found)
    return done


def ingest(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Fetch, parse, flatten, clean, validate and land every endpoint run.

    Rejected batches write nothing; one failing endpoint never stops the
    others, since every run is checked on its own. Returns one row per run.
    """
    return land_runs(endpoint_runs(spark, data_dir), root)


def land_runs(runs: DataFrame, root: str) -> DataFrame:
    """Land the accepted bodies of endpoint runs; one row per run with its outcome."""
    batches = parse_runs(runs)
    land_accepted(batches, root, each_day=False).check()
    return batches.outcomes


def live_runs(targets: DataFrame, run_date: str | _dt.date, root: str, transport_factory: Callable[[], Transport] | None = None,
              policy: RetryPolicy = DEFAULT_POLICY, max_concurrency: int = 4) -> DataFrame:
    """GET endpoints now, each in one run for ``run_date``; the responses are kept under ``<root>/responses``.

    ``targets`` holds one row per endpoint: endpoint_id, base_url and path, and
    ``answers`` if a log stands in for the servers. A run date that names no real
    date raises ``ValueError`` before any request.
    """
    day = to_run_date(run_date)
    shared_dir(targets.sparkSession)
    others = [c for c in targets.columns if c == "answers"]
    requests = targets.select("endpoint_id", request_url(F.col("base_url"), F.col("path")).alias("url"),
                              table_name_of(F.col("path")).alias("table_name"), *others)
    responses = fetch_and_store(requests, f"{root}/responses/{uuid.uuid4().hex}", transport_factory, policy,
                                max_concurrency)
    return spread(responses, "endpoint_id").select("*", F.col("endpoint_id").alias("fetch_id"), F.lit(day.isoformat()).alias("run_date"),
                            F.lit(1).alias("run_no"), F.lit(day).alias("run_day"))


def ingest_live(targets: DataFrame, run_date: str | _dt.date, root: str,
                transport_factory: Callable[[], Transport] | None = None,
                policy: RetryPolicy = DEFAULT_POLICY, max_concurrency: int = 4) -> DataFrame:
    """GET endpoints now (see :func:`live_runs`), land their records under ``run_date`` and say where they went.

    Bodies pass the same checks as logged ones. Returns endpoint_id, url,
    table_name, outcome, attempts, rows_landed and directory, which is null
    unless the endpoint's records landed.
    """
    runs = live_runs(targets, run_date, root, transport_factory, policy, max_concurrency)
    directory = F.format_string(landing.day_directory(root.replace("%", "%%"), SYSTEM, "%s", to_run_date(run_date)), "table_name")
    landed = (F.col("outcome") == "landed") & F.col("table_name").isNotNull()
    return land_runs(runs, root).join(runs.select("endpoint_id", "url"), "endpoint_id").select(
        "endpoint_id", "url", "table_name", "outcome", "attempts", "rows_landed",
        F.when(landed, directory).alias("directory"))


def logged_targets(spark: SparkSession, data_dir: str, day: _dt.date, chosen: DataFrame) -> DataFrame:
    """Endpoints to request for ``day``, with the fetch log's responses of that day as their servers' answers."""
    log = fetches(spark, data_dir).where(F.col("run_date").isin(spellings(day)))
    return chosen.select("endpoint_id", "base_url", "path").join(answers_of(log, ["endpoint_id"]), "endpoint_id", "left")


def fetch_live_to_landing_query(spark: SparkSession, data_dir: str, day: str = "2025-11-05") -> DataFrame:
    """Request every active endpoint for one run date, land accepted responses and report where they landed."""
    root, d = new_run_root(spark, "live"), to_run_date(day)
    active = endpoints(spark, data_dir).where("active")
    out = ingest_live(logged_targets(spark, data_dir, d, active), d, root)
    return out.select("endpoint_id", "url", "table_name", "attempts", "outcome", "rows_landed",
                      F.expr(f"substring(directory, {len(root) + 2})").alias("location"))


def ingest_endpoint_day(targets: DataFrame, run_date: str | _dt.date, root: str,
                        transport_factory: Callable[[], Transport] | None = None) -> DataFrame | None:
    """Ingest one endpoint for one run date; the records that this call landed, with their day directory.

    Each call lands its own copy and returns only that. ``location`` is relative to
    ``root``. A rejected batch lands nothing: its reason is logged, and the result is None.
    """
    spark = targets.sparkSession
    batches = parse_runs(live_runs(targets, run_date, root, transport_factory))
    files = [f.path for own in land_accepted(batches, root).check().files.values() for f in own]
    for run in batches.outcomes.where("outcome != 'landed'").limit(10).collect():
        log.warning("endpoint %s landed nothing for %s: %s %s", run.endpoint_id, run_date, run.outcome, run.offending or "")
    if not files:
        return None
    location = F.regexp_extract(F.col("_metadata.file_path"), rf"({SYSTEM}/[^/]+/year=[^/]+/month=[^/]+/day=[^/]+)/[^/]+$", 1)
    return spark.read.parquet(*files).select("*", location.alias("location"))


def ingest_endpoint_day_query(spark: SparkSession, data_dir: str, path: str = "locais/estados",
                              day: str = "2025-10-05") -> DataFrame:
    """Ingest the endpoint with a given path for one run date; the state records that landed, and where."""
    d = to_run_date(day)
    chosen = endpoints(spark, data_dir).where(F.col("path") == path).orderBy("endpoint_id").limit(1)
    landed = ingest_endpoint_day(logged_targets(spark, data_dir, d, chosen), d, new_run_root(spark, "endpoint"))
    return state_columns(landed if landed is not None else spark.createDataFrame([], "location string"), "location string")


def state_columns(df: DataFrame, last: str) -> DataFrame:
    """The columns of a state record, null where ``df`` lacks them, then one column more."""
    wanted = [*zip(STATE_COLUMNS, ("bigint", "string", "string", "bigint", "string", "string"), strict=False), tuple(last.split())]
    return df.select(*[(F.col(name) if name in df.columns else F.lit(None)).cast(kind).alias(name) for name, kind in wanted])


def ingest_endpoints_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome, attempts and landed rows of every endpoint run, landing accepted batches."""
    root = new_run_root(spark, "ingest")
    out = ingest(spark, data_dir, root)
    return out.select("endpoint_id", "run_date", "run_no", "table_name", "outcome",
                      "attempts", "rows_landed")


# --- daily refresh ---------------------------------------------------------------

def refresh_day(batches: Batches, root: str, day: str | _dt.date) -> DataFrame:
    """Take one run date's landed batches through landing, raw and bronze, per table.

    Returns table_name, ingestion_date, landed_batches, raw_rows, bronze_rows
    and bronze_columns. Each table is refreshed on its own, so one table's
    failure does not stop the others: it is logged, and its counts are null.
    """
    spark, d = batches.records.sparkSession, to_run_date(day)
    for namespace in ("raw", "bronze"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    day_out = batches.outcomes.where((F.col("outcome") == "landed") & (F.col("run_day") == F.lit(d)))
    done = land_accepted(batches.on(day_out), root)
    counts = {r["table_name"]: r["n"] for r in
              day_out.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = []
    for table in sorted({*done.files, *done.errors}):
        if table in done.errors:
            rows.append((table, d, int(counts.get(table, 0)), None, None, None))
            continue
        try:
            directory = landing.day_directory(root, SYSTEM, table, d)
            raw = landing.register_raw_table(spark, directory, table)
            bronze = landing.bronze_snapshot(raw, d)
            bronze = spark.read.parquet(landing.replace_snapshot(bronze, root, table))
            rows.append((table, d, int(counts.get(table, 0)), raw.count(), bronze.count(),
                         sorted(bronze.columns)))
        except Exception:
            log.exception("refreshing %s failed", table)
            rows.append((table, d, int(counts.get(table, 0)), None, None, None))
    schema = ("table_name string, ingestion_date date, landed_batches bigint, raw_rows bigint, "
              "bronze_rows bigint, bronze_columns array<string>")
    return spark.createDataFrame(rows, schema)


def refresh_tables(spark: SparkSession, data_dir: str, root: str,
                   day: str | _dt.date = "2025-10-15") -> DataFrame:
    """Refresh every landing table for one run date (see :func:`refresh_day`)."""
    return refresh_day(parse_runs(endpoint_runs(spark, data_dir, day)), root, day)


def refresh_tables_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run date through landing, raw and bronze for every landing table."""
    return refresh_tables(spark, data_dir, new_run_root(spark, "refresh"), "2025-10-15")


def states_bronze_snapshot_query(spark: SparkSession, data_dir: str,
                                 day: str = "2025-10-15") -> DataFrame:
    """The day's bronze table of states: flat, clean, distinct and date-stamped."""
    root = new_run_root(spark, "states")
    refresh_tables(spark, data_dir, root, day)
    return states_bronze_frame(spark)


STATE_COLUMNS = ["id", "sigla", "nome", "regiao_id", "regiao_sigla", "regiao_nome", "ingestion_date"]


def states_bronze_frame(spark: SparkSession) -> DataFrame:
    """The published states bronze table with its columns in feed order."""
    t = spark.table("bronze.estados")
    return t.select(*[c for c in STATE_COLUMNS if c in t.columns],
                    *[c for c in t.columns if c not in STATE_COLUMNS])


def bronze_states_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze history of the states: each run date's distinct records, one partition per ingestion_date."""
    root = new_run_root(spark, "states-history")
    runs = endpoint_runs(spark, data_dir).where(F.col("table_name") == "estados")
    files = land_accepted(parse_runs(runs), root).check().files.get("estados", [])
    history = f"{root}/bronze_history/estados"
    found = [state_columns(rows.withColumnRenamed(landing.DAY, "ingestion_date"), "ingestion_date date").distinct()
             for rows in landing.read_days(spark, root, SYSTEM, "estados", sorted({f.day for f in files}))]
    empty = state_columns(spark.createDataFrame([], "id bigint"), "ingestion_date date")
    landing.write_history(reduce(DataFrame.unionAll, found, empty), history)
    return spark.read.schema(empty.schema).parquet(history)


def add_to_registry(spark: SparkSession, data_dir: str, registry: str, *days: str | _dt.date) -> None:
    """Store the column statistics of some run dates, or all; a date that is there already is replaced."""
    batches = parse_runs(endpoint_runs(spark, data_dir, *days))
    landed = batches.outcomes.where("outcome = 'landed'").select("fetch_id")
    stats = column_stats(batches.records.join(landed, "fetch_id", "left_semi"), ["table_name", "run_day"])
    with small_shuffle_reads(batches.records):
        stats.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_day").parquet(registry)


def read_registry(spark: SparkSession, registry: str) -> DataFrame:
    """Columns that held data on any stored date: type over all dates, first and last date, and number of values."""
    stats = spark.read.parquet(registry).where("non_null > 0").withColumn("run_day", F.col("run_day").cast("date"))
    dates = stats.groupBy("table_name", "column").agg(
        F.min("run_day").alias("first_date"), F.max("run_day").alias("last_date"), F.count(F.lit(1)).alias("dates"))
    types = merged_stats(stats, ["table_name"]).select("table_name", "column", data_type().alias("data_type"), "non_null")
    same = types["table_name"].eqNullSafe(dates["table_name"]) & (types["column"] == dates["column"])
    return types.join(dates, same).select(types["table_name"], types["column"], "data_type", "first_date", "last_date", "dates", "non_null")


def column_registry_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column the API delivered: when it first and last held data, and its type over all dates."""
    registry = f"{new_run_root(spark, 'registry')}/columns"
    add_to_registry(spark, data_dir, registry)
    return read_registry(spark, registry)


PROGRESS = "table_name string, run_date date, landed_batches bigint, raw_rows bigint, bronze_rows bigint"


def catch_up(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Refresh every valid run date, oldest first; bronze keeps only each table's last date.

    ``<root>/progress`` logs each finished date: one row per refreshed table, and one
    without a table that closes the date. Finished dates are taken out before any
    body is read, so a run with nothing new only reads the log. Days land in a folder
    of this run and move to their place whole, so after a stop the landed days of
    unfinished dates are kept and the others land. Every date has the column types of
    its own records, and counts that don't depend on other dates. Returns
    table_name, run_date, landed_batches, raw_rows and bronze_rows.
    """
    log_dir = f"{root.rstrip('/')}/progress"
    progress = lambda: spark.read.schema(PROGRESS).parquet(log_dir).dropDuplicates(["table_name", "run_date"])
    days = fetches(spark, data_dir).select(parse_run_date(F.col("run_date")).alias("run_date")).where("run_date is not null").distinct()
    if path_exists(spark, log_dir):
        days = days.join(progress().where("table_name is null"), "run_date", "left_anti")
    if pending := sorted(r["run_date"] for r in days.collect()):
        refreshed, failed = refresh_days(parse_runs(endpoint_runs(spark, data_dir, *pending)), root)
        closed = [] if failed else [(None, day, None, None, None) for day in pending]
        spark.createDataFrame(refreshed + closed, PROGRESS).coalesce(1).write.mode("append").parquet(log_dir)
        Landing({}, failed).check()
    return progress().where("table_name is not null")


def refresh_days(batches: Batches, root: str) -> tuple[list[tuple], dict[str, Exception]]:
    """Land all days of the batches and publish each table's last one; progress rows, and tables with errors."""
    spark = batches.records.sparkSession
    for namespace in ("raw", "bronze"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    landed = batches.outcomes.where((F.col("outcome") == "landed") & F.col("table_name").isNotNull())
    # one row per table and day, never a row of data
    counts = {(r["table_name"], r["run_day"]): r["count"] for r in landed.groupBy("table_name", "run_day").count().collect()}
    tables = sorted({table for table, _ in counts})
    there = [(t, day) for t in tables for day in landing.landed_days(spark, root, SYSTEM, t)]
    staged = f"{root.rstrip('/')}/unfinished/{uuid.uuid4().hex}"
    new = landed.join(spark.createDataFrame(there, "table_name string, run_day date"), ["table_name", "run_day"], "left_anti")
    failed = land_accepted(batches.on(new), staged).errors
    refreshed = []
    for table in [t for t in tables if t not in failed]:
        try:
            landing.move_days(spark, staged, root, SYSTEM, table)
            days = sorted(day for t, day in counts if t == table)
            for rows in landing.read_days(spark, root, SYSTEM, table, days):
                day = F.col(f"`{landing.DAY}`").alias("run_date")
                copies = rows.groupBy(*[F.col(f"`{c}`") for c in rows.columns]).agg(F.count(F.lit(1)).alias("copies in raw"))
                for r in copies.groupBy(day).agg(F.sum("copies in raw").alias("raw"), F.count(F.lit(1)).alias("bronze")).collect():
                    refreshed.append((table, r["run_date"], counts[table, r["run_date"]], r["raw"], r["bronze"]))
            last = landing.landed_days(spark, root, SYSTEM, table)[-1]
            raw = landing.register_raw_table(spark, landing.day_directory(root, SYSTEM, table, last), table)
            landing.replace_snapshot(landing.bronze_snapshot(raw, last), root, table)
        except Exception as error:
            log.exception("refreshing %s failed", table)
            failed[table] = error
    return refreshed, failed


def daily_refresh_all_dates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up the daily refresh for every valid run date in the fetch log."""
    return catch_up(spark, data_dir, new_run_root(spark, "catchup"))

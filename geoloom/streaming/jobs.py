"""Streaming jobs over the bulk dump and the fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.operators.history import latest_per_key
from geoloom.plans.dump import SYSTEM, TABLE, read_landing_counts
from geoloom.plans.records import DELIVERY_COLUMNS, dated, flat_clean
from geoloom.session import new_run_root, path_exists
from geoloom.sinks.landing import PARTS, table_root

#: Size of the sketches of distinct ids: 2 ** 14 counters err by about 1%.
ID_SKETCH_BITS = 14


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """``<data_dir>/<name>.parquet``, a file or a folder of files, read as a stream.

    Files that are added to the folder are picked up as they arrive.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream may only name a single file by a pattern, here one that matches nothing else.
    return reader.parquet(f"{path[:-1]}[t]")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def dump_to_landing(spark: SparkSession, data_dir: str, root: str) -> None:
    """Continuously land the dump: flat, clean rows appended to their run date's day directory.

    Two queries share the source: valid rows go to the landing root through
    the file sink (partitioned by zero-padded year, month and day), rows whose
    run date names no real date go to a quarantine folder. Each has its own
    checkpoint, so a restart resumes exactly where it stopped.
    """
    src = dated(stream_table(spark, data_dir, "municipality_records"))
    good = flat_clean(src.where(F.col("run_day").isNotNull())).drop(*DELIVERY_COLUMNS)
    good = good.select(*[c for c in good.columns if c != "run_day"],
                       F.date_format("run_day", "yyyy").alias("year"),
                       F.date_format("run_day", "MM").alias("month"),
                       F.date_format("run_day", "dd").alias("day"))
    bad = src.where(F.col("run_day").isNull()).drop("run_day")
    q1 = (good.writeStream.format("parquet").partitionBy(*PARTS)
          .option("path", table_root(root, SYSTEM, TABLE))
          .option("checkpointLocation", f"{root}/_checkpoints/landing")
          .trigger(availableNow=True).start())
    q2 = (bad.writeStream.format("parquet").option("path", f"{root}/quarantine/{TABLE}")
          .option("checkpointLocation", f"{root}/_checkpoints/quarantine")
          .trigger(availableNow=True).start())
    _run(q1)
    _run(q2)


def stream_dump_to_landing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per landed day directory after streaming the whole dump into landing."""
    root = new_run_root(spark, "stream-landing")
    dump_to_landing(spark, data_dir, root)
    return read_landing_counts(spark, root)


def _ordering(flat: DataFrame) -> tuple[list[str], list[str]]:
    cols = [c for c in flat.columns if c not in DELIVERY_COLUMNS and c != "run_day"]
    return ["run_day", "landed_at", "delivery_file"], cols


def upsert_current(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Merge one micro-batch into the keyed current table stored as versions ``v=<batch_id>``.

    The new version is the winner per id among the batch's rows and the
    previous version's rows, under a total order (run day, landed_at,
    delivery_file, then the record columns), so the result does not depend
    on how rows were split into batches. Rewriting a batch after a restart
    recomputes the same version from the same predecessor: applying a batch
    twice changes nothing.
    """
    spark = batch.sparkSession
    order, cols = _ordering(batch)
    rows = batch.select(*cols, *order)
    prev_v = None
    if path_exists(spark, table_dir):
        prev_v = spark.read.parquet(table_dir).where(F.col("v") < batch_id).agg(F.max("v")).first()[0]
    if prev_v is not None:
        prev = spark.read.parquet(f"{table_dir}/v={prev_v}").select(*cols, *order)
        rows = rows.unionByName(prev)
    new = latest_per_key(rows, "id", order, cols).select(*cols, *order)
    new.write.mode("overwrite").parquet(f"{table_dir}/v={batch_id}")


def current_by_id(spark: SparkSession, data_dir: str, root: str) -> str:
    """Stream the dump into a current table keyed by id; returns the table folder."""
    src = dated(stream_table(spark, data_dir, "municipality_records"))
    flat = flat_clean(src.where(F.col("run_day").isNotNull()))
    table_dir = f"{root}/current/{TABLE}"
    q = (flat.writeStream.foreachBatch(lambda df, bid: upsert_current(df, bid, table_dir))
         .option("checkpointLocation", f"{root}/_checkpoints/current")
         .trigger(availableNow=True).start())
    _run(q)
    return table_dir


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest committed version of a keyed current table."""
    all_v = spark.read.parquet(table_dir)
    last = all_v.agg(F.max("v")).first()[0]
    t = spark.read.parquet(f"{table_dir}/v={last}")
    order, cols = _ordering(t)
    return t.select(*cols, "run_day", "landed_at")


def stream_current_by_id_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record of every municipality, maintained by upserts as the dump streams in."""
    root = new_run_root(spark, "stream-current")
    return read_current(spark, current_by_id(spark, data_dir, root))


def dedupe_dump(spark: SparkSession, data_dir: str, root: str) -> str:
    """Stream the dump, emitting each distinct row once; returns the sink folder.

    Streaming ``dropDuplicates`` over every column keeps the rows already seen
    in checkpointed state, and the file sink commits each batch exactly once.
    Nothing is dropped as late, so the state holds one key per distinct row;
    use the RocksDB state store provider for large dumps.
    """
    src = stream_table(spark, data_dir, "municipality_records")
    out = f"{root}/distinct/{TABLE}"
    q = (src.dropDuplicates().writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", f"{root}/_checkpoints/dedupe")
         .trigger(availableNow=True).start())
    _run(q)
    return out


def stream_dedupe_dump_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct dump row, emitted once by a streaming deduplication."""
    root = new_run_root(spark, "stream-dedupe")
    return spark.read.parquet(dedupe_dump(spark, data_dir, root))


def fetch_failure_windows(spark: SparkSession, data_dir: str, root: str) -> str:
    """Hourly attempts, failures and throttling per endpoint over the streaming fetch log.

    No watermark: a late attempt still updates its hour. Each batch writes the
    complete result table to its own folder ``batch=<id>``; a rerun of a batch
    rewrites the same folder, and readers take the latest batch.
    """
    src = stream_table(spark, data_dir, "fetches")
    agg = src.groupBy("endpoint_id", F.window("requested_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status_code").isNull() | (F.col("status_code") != 200)).alias("failures"),
        F.count_if(F.col("status_code") == 429).alias("throttled"))
    out = f"{root}/fetch_failure_windows"

    def write(df: DataFrame, batch_id: int) -> None:
        (df.select("endpoint_id", F.col("w.start").alias("window_start"), "attempts", "failures",
                   "throttled")
         .write.mode("overwrite").parquet(f"{out}/batch={batch_id}"))

    q = (agg.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", f"{root}/_checkpoints/windows")
         .trigger(availableNow=True).start())
    _run(q)
    return out


def stream_fetch_failure_windows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per endpoint and hour: attempts, failures and throttled requests, from a stream."""
    root = new_run_root(spark, "stream-windows")
    out = fetch_failure_windows(spark, data_dir, root)
    last = spark.read.parquet(out).agg(F.max("batch")).first()[0]
    return spark.read.parquet(f"{out}/batch={last}")


def daily_counts_with_watermark(spark: SparkSession, data_dir: str, root: str,
                                delay: str = "2 days", max_files_per_trigger: int | None = None) -> str:
    """Stream run-date counts that are final once the landed_at watermark passes; returns the sink folder.

    Rows are grouped by run date and the landing day (a one-day window of
    ``landed_at``); a group is emitted in append mode when the watermark,
    ``delay`` behind the latest ``landed_at`` seen, passes the end of its
    landing day. Rows arriving later than that are dropped by design. Each
    group carries a sketch of its ids, so that :func:`read_daily_counts` can
    add up a run date's landing days without counting an id twice.
    """
    src = dated(stream_table(spark, data_dir, "municipality_records", max_files_per_trigger))
    # watermarks need a time-zone-aware timestamp; the session time zone interprets landed_at
    src = src.where(F.col("run_day").isNotNull()).withColumn("landed_ts", F.col("landed_at").cast("timestamp"))
    agg = (src.withWatermark("landed_ts", delay)
           .groupBy(F.col("run_day").alias("run_date"), F.window("landed_ts", "1 day").alias("w"))
           .agg(F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("id", F.lit(ID_SKETCH_BITS)).alias("ids")))
    out = f"{root}/daily_counts"
    q = (agg.select("run_date", F.col("w.start").alias("landed_day"), "rows", "ids")
         .writeStream.outputMode("append").format("parquet").option("path", out)
         .option("checkpointLocation", f"{root}/_checkpoints/daily_counts")
         .trigger(availableNow=True).start())
    _run(q)
    return out


def read_daily_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """One row per run date: final rows, estimated municipalities and the last landing day counted."""
    return spark.read.parquet(counts_dir).groupBy("run_date").agg(
        F.sum("rows").alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("municipalities"),
        F.max("landed_day").alias("last_landed_day"))


def stream_daily_counts_with_watermark_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-date counts finalised by a watermark on landed_at."""
    root = new_run_root(spark, "stream-counts")
    return read_daily_counts(spark, daily_counts_with_watermark(spark, data_dir, root))

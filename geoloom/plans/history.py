"""History of the municipality dump across run dates.

Current records, day-over-day diffs, validity intervals, same-day conflicts,
the keyed current table, delivery lateness and duplication, completeness and
null profiles. Every job first reduces the dump to one row per (id, day) or per
group with combining aggregations, so the hot ids and states never land in one
task, and only the tiny per-day tables are ordered globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoloom.operators.history import (
    changes_between_days,
    day_sequence,
    latest_per_key,
    validity_intervals,
    version_sets,
)
from geoloom.operators.merge import current_version, merge_days, merged_dates, start_table
from geoloom.plans.records import DELIVERY_COLUMNS, dated, flat_clean, valid_dated
from geoloom.session import new_run_root
from geoloom.sources.tables import fetches, municipality_records

def uf_micro():
    """State id reached through microrregiao."""
    return F.col("microrregiao.mesorregiao.uf.id")


def uf_imediata():
    """State id reached through regiao_imediata."""
    return F.col("regiao_imediata.regiao_intermediaria.uf.id")


def _flat_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid-dated dump rows, flat and clean, with ``run_day``; delivery columns kept."""
    return flat_clean(valid_dated(municipality_records(spark, data_dir)))


def _record_cols(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in DELIVERY_COLUMNS and c != "run_day"]


def run_date_validation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct run-date spelling in fetches and the dump, with the date it names."""
    spellings = (fetches(spark, data_dir).select("run_date")
                 .union(municipality_records(spark, data_dir).select("run_date"))
                 .distinct())
    d = dated(spellings)
    return d.select(
        "run_date",
        F.col("run_day").isNotNull().alias("valid"),
        "run_day",
        F.date_format("run_day", "yyyy-MM-dd").alias("canonical"),
    )


def latest_record_frame(flat: DataFrame) -> DataFrame:
    """Current record per id: latest run day, then landed_at, then delivery_file, then columns."""
    cols = _record_cols(flat)
    best = latest_per_key(flat, "id", ["run_day", "landed_at", "delivery_file"], cols)
    return best.select(*cols, "run_day", "landed_at")


def latest_record_per_id_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every municipality, with its run day and landing time."""
    return latest_record_frame(_flat_valid(spark, data_dir))


def _versions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    flat = _flat_valid(spark, data_dir)
    cols = [c for c in _record_cols(flat) if c != "id"]
    sets = version_sets(flat, "id", "run_day", cols)
    days = day_sequence(flat.select(F.col("run_day").alias("day")).distinct())
    return sets, days


def snapshot_diff_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids added, removed or changed between each present run date and the previous one."""
    sets, days = _versions(spark, data_dir)
    out = changes_between_days(sets.withColumnRenamed("run_day", "day"), "id", "day", days)
    return out.select(F.col("day").alias("run_date"), "id", "change", F.col("prev_day").alias("prev_date"))


def change_history_intervals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals per municipality: consecutive present dates with one version set."""
    sets, days = _versions(spark, data_dir)
    iv = validity_intervals(sets.withColumnRenamed("run_day", "day"), "id", "day", days)
    return iv.select("id", "valid_from", "valid_to",
                     F.size("versions").alias("versions"), "is_current")


def conflicting_versions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities with several differing versions on one run date, and the columns that differ."""
    flat = _flat_valid(spark, data_dir)
    cols = _record_cols(flat)
    others = [c for c in cols if c != "id"]
    versions = flat.select("run_day", *cols).distinct()
    # Few ids have several versions, so only theirs are compared column by column.
    several = versions.groupBy("run_day", "id").count().where("count > 1").drop("count")
    versions = versions.join(several, ["run_day", "id"], "left_semi")
    # struct(c) keeps a null as a value of its own in the set
    agg = versions.groupBy("run_day", "id").agg(
        F.count(F.lit(1)).alias("versions"),
        *[F.size(F.collect_set(F.struct(F.col(c)))).alias(f"_n_{c}") for c in others],
    )
    differing = F.array_compact(F.array(*[
        F.when(F.col(f"_n_{c}") > 1, F.lit(c)) for c in others
    ]))
    return agg.select(
        F.col("run_day").alias("run_date"), "id",
        F.col("versions").cast("int").alias("versions"),
        F.array_sort(differing).alias("differing_columns"),
    )


def merge_into_current_frame(flat: DataFrame) -> DataFrame:
    """The keyed current table after folding every present run date in order.

    Folding dates oldest first, where each date's chosen row replaces the
    stored one, leaves every id with the chosen row of the last date holding
    it: that is the current record. ``first_seen`` and ``last_seen`` are the
    first and last present dates holding the id, and it is deleted when absent
    from the last present date. One aggregation pass gives the same table as
    the fold; :mod:`geoloom.operators.merge` applies dates one at a time.
    """
    current = latest_record_frame(flat)
    seen = flat.groupBy("id").agg(F.min("run_day").alias("first_seen"),
                                  F.max("run_day").alias("last_seen"))
    last_day = flat.agg(F.max("run_day").alias("_last"))
    cols = [c for c in current.columns if c not in ("run_day", "landed_at")]
    return (current.join(seen, "id")
            .crossJoin(F.broadcast(last_day))  # one row
            .select(*cols, "first_seen", "last_seen",
                    (F.col("last_seen") < F.col("_last")).alias("is_deleted")))


def update_current_table(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """Bring the current table stored in ``table_dir`` up to date with the dump; returns its rows.

    The first load stores the state after all present dates, computed in one
    pass. Later calls merge each date that the table lacks, oldest first, and
    leave merged dates alone.
    """
    flat = _flat_valid(spark, data_dir)
    if merged_dates(spark, table_dir) is None:
        days = sorted(r[0] for r in flat.select("run_day").distinct().collect())
        start_table(spark, table_dir, merge_into_current_frame(flat), days)
        return current_version(spark, table_dir)
    return merge_days(spark, table_dir, chosen_per_day(flat))


def merge_into_current_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current table keyed by id after upserting every run date; vanished ids are marked deleted."""
    return update_current_table(spark, data_dir, new_run_root(spark, "current"))


def late_deliveries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump files with a row landed on a calendar day after its run date."""
    df = valid_dated(municipality_records(spark, data_dir))
    g = df.groupBy("delivery_file", "run_day").agg(
        F.min("landed_at").alias("first_landed"),
        F.count(F.lit(1)).alias("rows"),
        F.max((F.to_date("landed_at") > F.col("run_day")).cast("int")).alias("_late"),
    )
    return g.where(F.col("_late") == 1).select(
        "delivery_file", "run_day", "first_landed",
        F.datediff(F.to_date("first_landed"), F.col("run_day")).alias("days_late"),
        "rows",
    )


def delivery_duplication_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date: rows, exact repeats and record versions re-delivered under another file."""
    df = valid_dated(municipality_records(spark, data_dir))
    all_cols = [c for c in df.columns if c != "run_day"]
    record = [c for c in all_cols if c not in ("delivery_file", "landed_at")]
    exact = df.groupBy("run_day", *all_cols).agg(F.count(F.lit(1)).alias("_n"))
    exact_day = exact.groupBy("run_day").agg(F.sum("_n").alias("rows"),
                                            F.count(F.lit(1)).alias("distinct_rows"))
    versions = df.groupBy("run_day", *record).agg(
        F.count_distinct("delivery_file").alias("_files"))
    version_day = versions.groupBy("run_day").agg(
        F.count(F.lit(1)).alias("record_versions"),
        F.sum((F.col("_files") >= 2).cast("long")).alias("redelivered"))
    return exact_day.join(version_day, "run_day").select(
        F.col("run_day").alias("run_date"), "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        "record_versions", "redelivered")


def daily_completeness_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per present run date: municipalities, ids missing since and new since the previous date."""
    df = valid_dated(municipality_records(spark, data_dir))
    present = df.select("id", F.col("run_day").alias("day")).distinct()
    days = day_sequence(present.select("day").distinct())
    counts = present.groupBy("day").agg(F.count(F.lit(1)).alias("municipalities"))
    changes = changes_between_days(
        present.withColumn("versions", F.lit(1)), "id", "day", days)
    ch = changes.groupBy("day").agg(
        F.sum((F.col("change") == "removed").cast("long")).alias("missing"),
        F.sum((F.col("change") == "added").cast("long")).alias("new_ids"))
    first = present.groupBy("id").agg(F.min("day").alias("day"))
    firsts = first.groupBy("day").agg(F.count(F.lit(1)).alias("_first"))
    from pyspark.sql import Window

    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = (days.select("day").join(counts, "day")
           .join(ch, "day", "left").join(firsts, "day", "left")
           .withColumn("ever_seen", F.sum(F.coalesce("_first", F.lit(0))).over(w)))
    return out.select(F.col("day").alias("run_date"), "municipalities",
                      F.coalesce("missing", F.lit(0)).alias("missing"),
                      F.coalesce("new_ids", F.lit(0)).alias("new_ids"),
                      F.col("ever_seen").cast("long").alias("ever_seen"))


def null_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per flat record column and run date, in one aggregation pass."""
    flat = _flat_valid(spark, data_dir)
    cols = _record_cols(flat)
    agg = flat.groupBy("run_day").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(F.col(c).isNull().cast("long")).alias(f"_null_{i}") for i, c in enumerate(cols)],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_null_{i}").alias("nulls"))
        for i, c in enumerate(cols)
    ]))
    return agg.select(F.col("run_day").alias("run_date"), "rows", stacked.alias("_s")).select(
        "run_date", F.col("_s.column").alias("column"), "rows", F.col("_s.nulls").alias("nulls"))


def state_of(df: DataFrame) -> DataFrame:
    """Add ``uf_id``: the state via microrregiao, else via regiao_imediata."""
    return df.withColumn("uf_id", F.coalesce(uf_micro(), uf_imediata()))


def municipalities_per_state_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct municipalities and rows per state and run date.

    The state of QA holds a tenth of the rows; ``count_distinct`` is planned as
    a two-level aggregation that first removes repeated (state, day, id)
    map-side, so that state never has to fit in one task.
    """
    df = state_of(valid_dated(municipality_records(spark, data_dir)))
    return df.groupBy("run_day", "uf_id").agg(
        F.count_distinct("id").alias("municipalities"),
        F.count(F.lit(1)).alias("rows"),
    ).withColumnRenamed("run_day", "run_date")


def approx_distinct_ids_per_day_query(spark: SparkSession, data_dir: str,
                                      size_bits: int = 16) -> DataFrame:
    """Exact rows and a HyperLogLog estimate of distinct ids per run date.

    The sketch holds at most ``2 ** size_bits`` small counters per date and is
    merged map-side, so memory does not grow with the number of ids. 16 bits
    keep estimates well inside a 2% error.
    """
    df = valid_dated(municipality_records(spark, data_dir))
    return df.groupBy("run_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("id", F.lit(size_bits))), F.lit(0)).alias("approx_ids"),
    ).withColumnRenamed("run_day", "run_date")


def approx_heavy_states_query(spark: SparkSession, data_dir: str,
                              min_share: float = 0.045) -> DataFrame:
    """States holding at least ``min_share`` of the dump's rows, in one pass.

    States are few, so their counts are kept exactly in a combining
    aggregation; one more tiny aggregation gives the total. The threshold sits
    between the 4% that must be excluded and the 5% that must be reported.
    """
    df = state_of(municipality_records(spark, data_dir)).where(F.col("uf_id").isNotNull())
    counts = df.groupBy("uf_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows").alias("_n"))
    return (counts.crossJoin(F.broadcast(total))  # one row
            .where(F.col("approx_rows") >= F.col("_n") * min_share)
            .select("uf_id", "approx_rows"))


def chosen_per_day(flat: DataFrame) -> DataFrame:
    """Each date's chosen row per id (latest landed_at, then delivery_file, then columns)."""
    cols = _record_cols(flat)
    # An id has few rows on a date, so a window shuffles wide rows once and keeps no group long.
    order = Window.partitionBy("id", "run_day").orderBy(
        F.desc("landed_at"), F.desc("delivery_file"), *[F.asc_nulls_last(f"`{c}`") for c in cols if c != "id"])
    return flat.withColumn("_place", F.row_number().over(order)).where("_place = 1").select(*cols, "run_day")

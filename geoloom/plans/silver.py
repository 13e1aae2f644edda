"""Tables that reports read, and the rules by which daily snapshots of the dump are published.

Each run date counts one row per municipality, the one that was delivered last.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoloom.functions.names import alphabetical, nfc_trimmed
from geoloom.operators.history import ascending_nulls_last
from geoloom.plans.history import chosen_per_day
from geoloom.plans.mentions import place_mention_exact_match_query
from geoloom.plans.records import DELIVERY_COLUMNS, flat_clean, valid_dated
from geoloom.session import new_run_root
from geoloom.sinks import landing
from geoloom.sources.tables import municipality_records, place_mentions, state_records

TABLE = "municipios"


def daily_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run date and municipality, with its state's id reached through either hierarchy."""
    chosen = chosen_per_day(flat_clean(valid_dated(municipality_records(spark, data_dir))))
    return chosen.withColumn("uf_id", F.coalesce("microrregiao_mesorregiao_uf_id", "regiao_imediata_regiao_intermediaria_uf_id"))


def states_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's records with the run date they come from and the first run date they no longer hold for."""
    states = flat_clean(valid_dated(state_records(spark, data_dir)))
    fields = ["sigla", "nome", "regiao_id", "regiao_sigla", "regiao_nome"]
    first = states.groupBy("id", "run_day", "landed_at").agg(F.min(ascending_nulls_last(fields)).alias("own"))
    last = first.groupBy("id", "run_day").agg(F.max_by("own", "landed_at").alias("own"))
    until = F.lead("run_day").over(Window.partitionBy("id").orderBy("run_day"))
    return last.select(F.col("id").alias("state"), F.col("run_day").alias("state_date"), until.alias("until"),
                       *[F.col(f"own.v{i}").alias(f) for i, f in enumerate(fields)])


def silver_municipalities_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date one clean row per municipality, with its state and region as the state feed last gave them."""
    states = states_by_period(spark, data_dir).withColumnsRenamed({"sigla": "uf_sigla", "nome": "uf_nome"})
    places = daily_municipalities(spark, data_dir)
    known = (F.col("uf_id") == F.col("state")) & (F.col("state_date") <= F.col("run_day")) \
        & (F.col("until").isNull() | (F.col("run_day") < F.col("until")))
    silver = places.select("run_day", "id", "nome", "populacao", "area_km2", "uf_id").join(states, known, "left").select(
        F.col("run_day").alias("run_date"), "id", nfc_trimmed("nome").alias("nome"), "populacao", "area_km2", "uf_id", "uf_sigla",
        nfc_trimmed("uf_nome").alias("uf_nome"), "regiao_id", "regiao_sigla", "regiao_nome", "state_date")
    stored = f"{new_run_root(spark, 'silver')}/{TABLE}"
    silver.repartition("run_date").write.partitionBy("run_date").parquet(stored)
    return spark.read.schema(silver.schema).parquet(stored).select(*silver.columns)


def state_population_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities, population, area and density per state and run date."""
    both = F.col("populacao").isNotNull() & F.col("area_km2").isNotNull()
    area = F.sum(F.when(both, F.col("area_km2")))
    return daily_municipalities(spark, data_dir).groupBy(F.col("run_day").alias("run_date"), "uf_id").agg(
        F.count(F.lit(1)).alias("municipalities"), F.count("populacao").alias("with_population"),
        F.sum("populacao").alias("population"), F.sum("area_km2").alias("area_km2"),
        F.when(area != 0, F.sum(F.when(both, F.col("populacao"))) / area).alias("density"))


def municipality_lookup(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Write one JSON document per state under ``root``: its current municipalities in alphabetical order.

    Current are those of the last run date. One whose name is blank there keeps the
    last name it had. A document grows with the municipalities of a state, not with
    the deliveries. Returns the documents: uf and municipalities (id, nome).
    """
    dump = valid_dated(municipality_records(spark, data_dir))
    uf = F.coalesce("microrregiao_mesorregiao_uf_sigla", "regiao_imediata_regiao_intermediaria_uf_sigla")
    # A municipality has few names, so they are cleaned once each and not once a day.
    named = chosen_per_day(flat_clean(dump)).groupBy("id", "nome").agg(
        F.max("run_day").alias("day"), F.max_by(uf, "run_day").alias("uf"))
    named = named.withColumn("nome", nfc_trimmed("nome"))
    places = named.groupBy("id").agg(
        F.max("day").alias("day"), F.max_by("uf", "day").alias("uf"),
        F.max_by("nome", F.when(F.col("nome").isNotNull(), F.col("day"))).alias("nome"))
    last = F.broadcast(dump.agg(F.max("run_day").alias("day")))  # one row
    entry = F.struct(F.col("nome").isNull(), alphabetical("nome").alias("order"), "nome", "id")
    documents = places.join(last, "day").groupBy("uf").agg(F.transform(
        F.array_sort(F.collect_list(entry)), lambda x: F.struct(x["id"].alias("id"), x["nome"].alias("nome"))).alias("municipalities"))
    stored = f"{root.rstrip('/')}/municipality_lookup"
    documents.withColumn("state", F.col("uf")).write.partitionBy("state").json(stored)
    return spark.read.schema(documents.schema).json(stored).select("uf", "municipalities")


def municipality_lookup_by_state_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per state with its current municipalities, for address forms and similar lookups."""
    return municipality_lookup(spark, data_dir, new_run_root(spark, "lookup"))


def enrich_partner_places_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place that partner systems name, with its municipality as it stood on the day of the mention.

    A municipality absent on that day is taken as it last was; before its first run date nothing is known of it.
    """
    official = ["nome", "uf_sigla", "regiao_nome", "populacao", "area_km2"]
    mentions = place_mentions(spark, data_dir).select("mention_id", "source", F.to_date("observed_at").alias("day")).join(
        place_mention_exact_match_query(spark, data_dir), "mention_id")
    until = F.lead("run_date").over(Window.partitionBy("id").orderBy("run_date"))
    periods = silver_municipalities_query(spark, data_dir).select("id", "run_date", until.alias("until"), *official)
    # Dates are looked up once for each municipality and day, however often it is mentioned.
    asked = mentions.select(F.col("municipio_id").alias("id"), "day").where("id is not null").distinct()
    holds = (F.col("run_date") <= F.col("day")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    known = asked.join(periods, "id").where(holds).select(
        F.col("id").alias("municipio_id"), "day", *official, F.col("run_date").alias("as_of"))
    return mentions.join(known, ["municipio_id", "day"], "left").select(
        "mention_id", "source", "status", "municipio_id", *official, "as_of")


def on_time() -> Column:
    """Whether a row landed by the end of its run date."""
    return F.to_date("landed_at") <= F.col("run_day")


def rebuild_late_dates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the bronze partitions of run dates with late rows; what each had been missing."""
    dump = valid_dated(municipality_records(spark, data_dir)).withColumn("on_time", on_time())
    late = dump.where(~F.col("on_time")).select("run_day").distinct()
    flat = flat_clean(dump.join(late, "run_day", "left_semi")).drop(*DELIVERY_COLUMNS)
    rows = flat.groupBy(*[c for c in flat.columns if c != "on_time"]).agg(F.max("on_time").alias("published"))
    bronze = f"{new_run_root(spark, 'rebuilt')}/bronze_history/{TABLE}"
    snapshots = rows.withColumnRenamed("run_day", "ingestion_date")
    landing.write_history(snapshots.where("published").drop("published"), bronze)
    landing.write_history(snapshots.drop("published"), bronze)
    before = F.sum(F.col("published").cast("long"))
    ids = rows.groupBy("run_day", "id").agg(F.count(F.lit(1)).alias("rebuilt"), before.alias("before"))
    return ids.groupBy(F.col("run_day").alias("run_date")).agg(
        F.sum("before").alias("published_rows"), F.sum("rebuilt").alias("rebuilt_rows"),
        F.count_if(F.col("before") == 0).alias("missing_ids"),
        F.count_if((F.col("before") > 0) & (F.col("rebuilt") > F.col("before"))).alias("revised_ids"))


def publish_if_complete(spark: SparkSession, data_dir: str, root: str, least_percent: int = 95) -> DataFrame:
    """Decide date by date whether a snapshot is complete enough to replace the published one.

    A date's candidate is what landed by its end. It is published if it holds at
    least ``least_percent`` of the ids of the last published candidate. Earlier
    snapshots would be replaced at once, so only the one that ends up live is written.
    """
    dump = valid_dated(municipality_records(spark, data_dir))
    ids = dump.where(on_time()).select("run_day", "id").distinct().checkpoint()
    # one row per run date: bounded by the calendar
    sizes = dict(ids.groupBy("run_day").count().collect())
    order = sorted(sizes)
    before = dict(zip(order[1:], order, strict=False))
    previous = F.lag("run_day").over(Window.partitionBy("id").orderBy("run_day"))
    shared = {(d, p): n for d, p, n in
              ids.withColumn("previous", previous).groupBy("run_day", "previous").count().collect() if before.get(d) == p}

    def kept(day: _dt.date, live: _dt.date) -> int:
        if before[day] == live:
            return shared.get((day, live), 0)
        # only after a held date is the published candidate not the one before
        on = lambda d: ids.where(F.col("run_day") == F.lit(d)).select("id")
        return on(day).join(on(live), "id").count()

    live, report = None, []
    for (day,) in dump.select("run_day").distinct().orderBy("run_day").collect():
        size, expected = sizes.get(day, 0), sizes.get(live, 0)
        same = kept(day, live) if size and live else 0
        published = size > 0 and 100 * same >= least_percent * expected
        live = day if published else live
        report.append((day, size, expected, same, published, live))
    if live:
        snapshot = flat_clean(dump.where(on_time() & (F.col("run_day") == F.lit(live)))).drop(*DELIVERY_COLUMNS, "run_day")
        landing.replace_snapshot(landing.bronze_snapshot(snapshot, live), root, TABLE)
    return spark.createDataFrame(report, "run_date date, municipalities long, expected long, kept long, published boolean, live_date date")


def publish_if_complete_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each day's municipality snapshot only if it holds 95 % of the ids of the last published one."""
    return publish_if_complete(spark, data_dir, new_run_root(spark, "publish"))

"""The locality hierarchy of one date: nodes, rollups, consistency, ancestors, states.

Municipality records carry two paths up the hierarchy:
municipio -> microrregiao -> mesorregiao -> uf -> regiao and
municipio -> regiao_imediata -> regiao_intermediaria -> uf -> regiao.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.names import name_key
from geoloom.operators.graph import transitive_closure
from geoloom.operators.history import day_sequence, validity_intervals, version_sets
from geoloom.plans.records import on_day, valid_dated
from geoloom.sources.tables import municipality_records, state_records

HIERARCHY_DATE = "2025-11-15"

MICRO = "microrregiao"
MESO = "microrregiao.mesorregiao"
UF_M = "microrregiao.mesorregiao.uf"
REG_M = "microrregiao.mesorregiao.uf.regiao"
IMED = "regiao_imediata"
INTER = "regiao_imediata.regiao_intermediaria"
UF_I = "regiao_imediata.regiao_intermediaria.uf"
REG_I = "regiao_imediata.regiao_intermediaria.uf.regiao"


def records_on(spark: SparkSession, data_dir: str, day: str | _dt.date) -> DataFrame:
    """Dump rows whose run date denotes ``day`` (padded or not)."""
    return on_day(municipality_records(spark, data_dir), day)


def _node(level: str, path: str | None, parent_level: str | None, parent_path: str | None) -> Column:
    """A node row built from a struct path, with its parent's id; null when the struct is null."""
    me = F.col(path) if path else None
    idc = me.getField("id") if path else F.col("id")
    name = me.getField("nome") if path else F.col("nome")
    parent = F.col(parent_path).getField("id") if parent_path else F.lit(None).cast("bigint")
    plevel = F.when(parent.isNotNull(), F.lit(parent_level)) if parent_level else F.lit(None).cast("string")
    row = F.struct(F.lit(level).alias("level"), idc.alias("id"), name.alias("name"),
                   plevel.alias("parent_level"), parent.alias("parent_id"))
    return F.when(me.isNotNull(), row) if path else row


def nodes(records: DataFrame) -> DataFrame:
    """Every hierarchy node named by the records, with its parent; one row per distinct node-parent."""
    mun_micro = F.when(F.col(MICRO).isNotNull(), _node("municipio", None, "microrregiao", MICRO))
    mun_imed = F.when(F.col(IMED).isNotNull(), _node("municipio", None, "regiao_imediata", IMED))
    mun_alone = F.when(F.col(MICRO).isNull() & F.col(IMED).isNull(), _node("municipio", None, None, None))
    all_nodes = F.array_compact(F.array(
        mun_micro, mun_imed, mun_alone,
        _node("microrregiao", MICRO, "mesorregiao", MESO),
        _node("mesorregiao", MESO, "uf", UF_M),
        _node("uf", UF_M, "regiao", REG_M),
        _node("regiao", REG_M, None, None),
        _node("regiao_imediata", IMED, "regiao_intermediaria", INTER),
        _node("regiao_intermediaria", INTER, "uf", UF_I),
        _node("uf", UF_I, "regiao", REG_I),
        _node("regiao", REG_I, None, None),
    ))
    return records.select(F.inline(all_nodes)).distinct()


def hierarchy_nodes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The locality dimension of one date: every node with its parent."""
    return nodes(records_on(spark, data_dir, HIERARCHY_DATE))


def hierarchy_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct municipalities per region, state, mesoregion and microregion, with subtotals.

    Each record is expanded into the groups it belongs to (at most five), then
    distinct (group, id) pairs are counted; both steps combine map-side, so
    the grand total never gathers raw rows in one task.
    """
    r = records_on(spark, data_dir, HIERARCHY_DATE)
    reg, uf = F.col(f"{REG_M}.id"), F.col(f"{UF_M}.id")
    meso, micro = F.col(f"{MESO}.id"), F.col(f"{MICRO}.id")
    nb = F.lit(None).cast("bigint")

    def g(level, a, b, c, d):
        return F.struct(F.lit(level).alias("level"), a.alias("regiao_id"), b.alias("uf_id"),
                        c.alias("mesorregiao_id"), d.alias("microrregiao_id"))

    has_micro = F.col(MICRO).isNotNull()
    groups = F.array_compact(F.array(
        F.when(has_micro, g("microrregiao", reg, uf, meso, micro)),
        F.when(has_micro, g("mesorregiao", reg, uf, meso, nb)),
        F.when(has_micro, g("uf", reg, uf, nb, nb)),
        F.when(has_micro, g("regiao", reg, nb, nb, nb)),
        g("total", nb, nb, nb, nb),
    ))
    exp = r.select("id", F.inline(groups))
    keys = ["level", "regiao_id", "uf_id", "mesorregiao_id", "microrregiao_id"]
    return exp.groupBy(*keys).agg(F.count_distinct("id").alias("municipalities"))


def hierarchy_consistency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities whose two paths disagree on the state, or lack a path, on one date."""
    r = records_on(spark, data_dir, HIERARCHY_DATE)
    um, ui = F.col(f"{UF_M}.id"), F.col(f"{UF_I}.id")
    issue = (F.when(um.isNotNull() & ui.isNotNull() & (um != ui), F.lit("mismatch"))
             .when(um.isNull() & ui.isNotNull(), F.lit("missing_micro"))
             .when(um.isNotNull() & ui.isNull(), F.lit("missing_imediata"))
             .when(um.isNull() & ui.isNull(), F.lit("missing_both")))
    return (r.select("id", um.alias("uf_micro"), ui.alias("uf_imediata"), issue.alias("issue"))
            .where(F.col("issue").isNotNull()).distinct())


def hierarchy_ancestors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node's ancestors on one date, with the fewest links to reach each."""
    n = nodes(records_on(spark, data_dir, HIERARCHY_DATE)).where(F.col("parent_id").isNotNull())
    links = n.select(F.struct("level", "id").alias("node"),
                     F.struct(F.col("parent_level").alias("level"), F.col("parent_id").alias("id")).alias("parent"))
    c = transitive_closure(links)
    return c.select(F.col("node.level").alias("level"), F.col("node.id").alias("id"),
                    F.col("ancestor.level").alias("ancestor_level"),
                    F.col("ancestor.id").alias("ancestor_id"), F.col("depth").cast("int"))


def orphan_state_references_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality rows naming a state absent from the same date's state feed.

    References are counted per (date, state) first, so the anti-join compares
    two small aggregates instead of raw rows.
    """
    m = valid_dated(municipality_records(spark, data_dir))
    refs = m.select("run_day", F.explode(F.array_distinct(F.array_compact(
        F.array(F.col(f"{UF_M}.id"), F.col(f"{UF_I}.id"))))).alias("uf_id"))
    counts = refs.groupBy("run_day", "uf_id").agg(F.count(F.lit(1)).alias("rows"))
    states = valid_dated(state_records(spark, data_dir)).select(
        "run_day", F.col("id").alias("uf_id")).distinct()
    return (counts.join(states, ["run_day", "uf_id"], "left_anti")
            .select(F.col("run_day").alias("run_date"), "uf_id", "rows"))


def state_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each state's attributes over the daily state snapshots."""
    s = valid_dated(state_records(spark, data_dir)).select(
        "id", F.col("run_day").alias("day"), "sigla", "nome",
        F.col("regiao.id").alias("regiao_id"), F.col("regiao.sigla").alias("regiao_sigla"),
        F.col("regiao.nome").alias("regiao_nome"))
    cols = ["sigla", "nome", "regiao_id", "regiao_sigla", "regiao_nome"]
    sets = version_sets(s, "id", "day", cols)
    days = day_sequence(s.select("day").distinct())
    iv = validity_intervals(sets, "id", "day", days)
    return iv.select("id", "valid_from", "valid_to", F.explode("versions").alias("v")).select(
        "id", "valid_from", "valid_to", *[F.col(f"v.{c}").alias(c) for c in cols])


def homonym_municipalities_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct municipalities sharing a normalised name within one state on a date."""
    r = records_on(spark, data_dir, HIERARCHY_DATE).where(
        F.col(f"{UF_M}.id").isNotNull() & F.col("nome").isNotNull())
    keyed = r.select(F.col(f"{UF_M}.id").alias("uf_id"), "id", "nome").distinct() \
        .withColumn("name_key", name_key(F.col("nome")))
    pairs = keyed.select("uf_id", "name_key", "id").distinct()
    g = pairs.groupBy("uf_id", "name_key").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    return g.where(F.size("ids") >= 2).select("uf_id", "name_key", "ids",
                                              F.size("ids").cast("int").alias("n"))

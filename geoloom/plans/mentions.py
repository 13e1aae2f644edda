"""Resolving free-text place mentions and choosing canonical municipality names.

Candidates are the municipalities of the dump with their name keys and state
abbreviations. Matching is always an equi-join on a key (name key, or an
order-free letters key), never a comparison of all pairs; the candidate side
is one row per distinct (id, key, state) and is broadcast by adaptive
execution only when its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.mentions import letters_of, parse_mention
from geoloom.functions.names import name_key, nfc_name
from geoloom.operators.graph import connected_components
from geoloom.sources.tables import municipality_records, place_mentions



def uf_sigla():
    """State abbreviation reached through microrregiao."""
    return F.col("microrregiao.mesorregiao.uf.sigla")


def candidates(spark: SparkSession, data_dir: str, former_names: bool = False) -> DataFrame:
    """Distinct (id, name_key, sigla) of every municipality on any date.

    With ``former_names`` the names in ``nomes_anteriores`` are added as keys too.
    """
    r = municipality_records(spark, data_dir)
    names = r.select("id", "nome", uf_sigla().alias("sigla"))
    if former_names:
        names = names.unionByName(r.select("id", F.explode("nomes_anteriores").alias("nome"),
                                           uf_sigla().alias("sigla")))
    names = names.where(F.col("nome").isNotNull()).distinct()
    return names.select("id", name_key(F.col("nome")).alias("name_key"), "sigla").distinct()


def parsed_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    m = place_mentions(spark, data_dir)
    p = parse_mention(F.col("raw_text"), F.col("state_hint"))
    return m.select("mention_id", "label_municipio_id", p.alias("_p")).select(
        "mention_id", "label_municipio_id", "_p.name_key", "_p.state", "_p.letters")


def _resolve(mentions: DataFrame, cands: DataFrame, key: str) -> DataFrame:
    """(mention_id, n_ids, any_id) for candidates equal on ``key`` and the state when known.

    Candidates are first reduced to one row per name and state, and one per name
    for mentions without a state, so a common name multiplies no mention.
    """
    named = cands.select("id", F.col(key).alias("_ck"), F.col("sigla").alias("_cs"))
    found = [F.count_distinct("id").alias("n"), F.min("id").alias("least")]
    c = named.where("_cs is not null").groupBy("_ck", "_cs").agg(*found).unionByName(
        named.groupBy("_ck").agg(*found).withColumn("_cs", F.lit(None).cast("string")))
    j = mentions.join(c, (mentions[key] == c["_ck"]) & mentions["state"].eqNullSafe(c["_cs"]), "left")
    return j.groupBy("mention_id").agg(F.coalesce(F.max("n"), F.lit(0)).alias("n_ids"), F.min("least").alias("any_id"))


def place_mention_exact_match_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions resolved by normalised exact name, disambiguated by state suffix or hint."""
    m = parsed_mentions(spark, data_dir)
    r = _resolve(m, candidates(spark, data_dir), "name_key")
    status = (F.when(F.col("n_ids") == 1, F.lit("matched"))
              .when(F.col("n_ids") > 1, F.lit("ambiguous")).otherwise(F.lit("unmatched")))
    return r.select("mention_id", F.when(F.col("n_ids") == 1, F.col("any_id")).alias("municipio_id"),
                    status.alias("status"))


def mention_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected clusters of mentions linked by equal (name key, state) or a shared label."""
    m = parsed_mentions(spark, data_dir)
    key_group = F.concat(F.lit("k:"), F.to_json(F.struct("name_key", "state")))
    label_group = F.concat(F.lit("l:"), F.col("label_municipio_id").cast("string"))
    groups = m.select(F.col("mention_id").alias("item"),
                      F.array_compact(F.array(key_group, label_group)).alias("_g"))
    memberships = groups.select("item", F.explode("_g").alias("group"))
    comp = connected_components(memberships)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    # Clusters are as many as places, too many to broadcast.
    return comp.join(sizes.hint("merge"), "component").select(
        F.col("item").alias("mention_id"), F.col("component").alias("cluster_id"), "cluster_size")


# Minimum precision a matching rule must show on training mentions to be used.
MIN_RULE_PRECISION = 0.9


def _half() -> Column:
    """Which half of the mentions one belongs to, 0 or 1."""
    return F.pmod(F.xxhash64("mention_id"), F.lit(2))


def _only_label(chosen: Column) -> Column:
    """The label that all chosen mentions of a group share, else null."""
    label = F.when(chosen, F.col("label_municipio_id"))
    return F.when(F.min(label) == F.max(label), F.min(label))


def place_mention_matcher(spark: SparkSession, data_dir: str,
                          is_training=None) -> DataFrame:
    """Map messy mentions to municipality ids, learning rule confidences from labelled mentions.

    Rules, in order: exact name key (with state), order-free letters key
    (swapped letters, shifted spaces; with state, then without), and an alias
    table of normalised texts learned from training labels. Each rule's score
    is its precision on the training mentions, where aliases are learned from one
    half and judged on the other; a mention takes the first rule
    that gives it exactly one id, and abstains (null id) otherwise or when the
    rule's precision is below ``MIN_RULE_PRECISION``.
    ``is_training`` selects the training mentions (default: labelled ones
    whose id is not divisible by 5, leaving the rest held out).
    """
    m = parsed_mentions(spark, data_dir)
    train_flag = is_training if is_training is not None else (
        F.col("label_municipio_id").isNotNull() & (F.col("mention_id") % 5 != 0))
    m = m.withColumn("_train", train_flag)
    c = candidates(spark, data_dir, former_names=True)
    c = c.withColumn("letters", letters_of(F.col("name_key")))

    exact = _resolve(m, c, "name_key").select("mention_id", F.col("n_ids").alias("n1"),
                                             F.col("any_id").alias("id1"))
    fuzzy = _resolve(m, c, "letters").select("mention_id", F.col("n_ids").alias("n2"),
                                            F.col("any_id").alias("id2"))
    loose = _resolve(m.withColumn("state", F.lit(None).cast("string")), c, "letters").select(
        "mention_id", F.col("n_ids").alias("n3"), F.col("any_id").alias("id3"))
    # labels outside the records can't be predicted
    known = c.select(F.col("id").alias("label_municipio_id")).distinct()
    train = m.where("_train").join(known, "label_municipio_id", "left_semi")
    alias = train.groupBy("name_key").agg(
        _only_label(F.lit(True)).alias("id4"),
        *[_only_label(_half() == half).alias(f"_from_{half}") for half in (0, 1)])
    j = (m.join(exact, "mention_id", "left").join(fuzzy, "mention_id", "left")
         .join(loose, "mention_id", "left").join(alias, "name_key", "left"))
    rule = (F.when(F.col("n1") == 1, F.lit("exact"))
            .when(F.col("n2") == 1, F.lit("letters"))
            .when(F.col("n3") == 1, F.lit("letters_any_state"))
            .when(F.col("id4").isNotNull(), F.lit("alias")))
    pred = (F.when(F.col("n1") == 1, F.col("id1")).when(F.col("n2") == 1, F.col("id2"))
            .when(F.col("n3") == 1, F.col("id3")).otherwise(F.col("id4")))
    j = j.withColumn("_rule", rule).withColumn("_pred", pred)
    # A mention's own label must not vouch for it: aliases are judged by those that the other half teaches.
    judged = F.when(F.col("_rule") != "alias", F.col("_pred")).otherwise(
        F.when(_half() == 0, F.col("_from_1")).otherwise(F.col("_from_0")))
    prec = (j.where(F.col("_train") & F.col("_rule").isNotNull())
            .groupBy("_rule").agg(F.avg((judged == F.col("label_municipio_id")).cast("double")).alias("_prec")))
    out = j.join(F.broadcast(prec), "_rule", "left")  # one row per rule
    usable = F.coalesce(F.col("_prec"), F.lit(0.0)) >= MIN_RULE_PRECISION
    return out.select("mention_id",
                      F.when(usable, F.col("_pred")).alias("municipio_id"),
                      F.when(usable, F.col("_prec")).otherwise(F.lit(0.0)).alias("score"))


def place_mention_matcher_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted municipality and confidence for every mention."""
    return place_mention_matcher(spark, data_dir)


def canonical_municipality_names_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display name per municipality across padded, decomposed, re-cased and renamed spellings.

    Spellings are cleaned (NFC, trimmed, single spaces). The current name is
    the name key of the latest delivery; among its spellings the one used by
    most rows wins, preferring mixed case over all-capitals, then the most
    recent. Also returns the name key and how many raw spellings were seen.
    """
    from geoloom.plans.records import valid_dated

    r = valid_dated(municipality_records(spark, data_dir)).where(F.col("nome").isNotNull())
    spell = r.groupBy("id", "nome").agg(F.count(F.lit(1)).alias("rows"),
                                        F.max("run_day").alias("last_day"),
                                        F.max("landed_at").alias("last_landed"))
    spell = spell.withColumn("clean", nfc_name(F.col("nome"))).withColumn("key", name_key(F.col("nome")))
    latest = spell.groupBy("id").agg(
        F.max_by("key", F.struct("last_day", "last_landed")).alias("current_key"),
        F.count(F.lit(1)).alias("spellings"), F.max("last_day").alias("last_run_day"))
    per_clean = spell.groupBy("id", "key", "clean").agg(F.sum("rows").alias("rows"),
                                                       F.max("last_day").alias("last_day"))
    j = per_clean.join(latest, "id").where(F.col("key") == F.col("current_key"))
    mixed = F.col("clean") != F.upper(F.col("clean"))
    best = j.groupBy("id", "spellings", "last_run_day", "current_key").agg(
        F.max(F.struct(mixed.alias("m"), F.col("rows"), F.col("last_day"), F.col("clean"))).alias("b"))
    return best.select("id", F.col("b.clean").alias("canonical_name"),
                       F.col("current_key").alias("name_key"),
                       F.col("spellings").cast("int").alias("spellings"), "last_run_day")

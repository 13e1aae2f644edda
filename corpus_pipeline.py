"""From raw documents to packed training sequences, one operator per stage.

Every stage takes what the stage before it kept. Results are stored between
stages, so a lost executor repeats a part of one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm.jaccard_join import drop_similar
from geoloom.llm.language_id import identify_language, train_language_model
from geoloom.llm.packing import pack_documents
from geoloom.llm.quality_net import fit_on_labels, score_quality
from geoloom.session import new_run_root
from geoloom.sources.tables import read_table

#: Documents whose probability of good quality is lower go.
LEAST_QUALITY = 0.3


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one column beside its text, so that its columns cannot clash with an operator's."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text")


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; unclear ones and those without letters go."""
    found = identify_language(whole_rows(docs), train_language_model(docs))
    return found.where("accepted").select("doc.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network, taught by the labelled ones, doesn't reject."""
    net = fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    found = score_quality(whole_rows(docs), net)
    return found.where(F.col("score") >= LEAST_QUALITY).select("doc.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_similar(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's pieces lie in training sequences."""
    return pack_documents(docs.select("doc_id", "text"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known languages", known_languages),
    ("good quality", good_quality),
    ("without near copies", without_near_copies),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing the result of each."""
    root = new_run_root(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stored = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs

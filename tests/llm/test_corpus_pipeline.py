"""The corpus pipeline from a folder of small made-up tables to packed sequences."""

import os

import pytest

import corpus_pipeline


@pytest.fixture
def tables(spark, tmp_path, prose):
    rows = [(i, prose(i), "en", "web", i) for i in range(200)] + [(300, prose(0), "en", "web", 1), (301, None, "en", "web", 1), (302, "!!", None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, 1) for i in range(100)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path), docs


def test_stages_keep_columns_and_take_effect(spark, tables):
    folder, docs = tables
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
    kept = corpus_pipeline.known_languages(spark, docs, folder)
    assert {301, 302}.isdisjoint(r.doc_id for r in kept.collect())
    assert corpus_pipeline.without_near_copies(spark, docs, folder).where("doc_id in (0, 300)").count() == 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public vocabulary files")
def test_run_packs_what_the_stages_keep(spark, tables):
    got = corpus_pipeline.run(spark, tables[0])
    ids = {r.doc_id for r in got.collect()}
    assert len(ids & {0, 300}) == 1
    assert 190 <= len(ids) <= 200


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public vocabulary files")
def test_run_on_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

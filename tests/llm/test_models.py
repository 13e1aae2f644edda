"""Learned operators on held-out rows."""

import pytest
from pyspark.sql import functions as F

from geoloom.llm.language_id import identify_language, train_language_model
from geoloom.llm.quality_net import fit_on_labels, score_quality, train_quality_net
from geoloom.llm.sampling import bounded_sample, fold

#: Made-up sentences of two languages that differ in their words.
ALPHABETS = {"aa": "lorimanetu", "bb": "kzwgyvxqpj"}


def sentence(letters: str, seed: int) -> str:
    words = []
    for i in range(30):
        seed = (seed * 48271 + i + 1) % 2147483647
        words.append("".join(letters[seed // 10**k % 10] for k in range(2 + seed % 5)))
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, sentence(ALPHABETS[lang], 7 * i + 1), lang, int(lang == "aa")) for i in range(300) for lang in [("aa", "bb")[i % 2]]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, label int").cache()


def test_language_of_held_out_texts(spark, labelled):
    model = train_language_model(labelled.where("doc_id < 200"))
    got = identify_language(labelled.where("doc_id >= 200"), model)
    assert got.where("lang_pred = lang and score between 0 and 1").count() >= 98
    odd = spark.createDataFrame([(None, "x"), ("", "x"), ("123 !?", "x"), (sentence(ALPHABETS["aa"], 5) * 400, "x")], "text string, score string")
    found = identify_language(odd, model).collect()
    assert sorted(r.lang_pred for r in found) == ["aa", "und", "und", "und"]
    assert all(r.accepted == (r.lang_pred == "aa") for r in found)
    assert identify_language(odd.limit(0), model).count() == 0


def test_no_labelled_text_teaches_nothing(labelled):
    few = labelled.where("doc_id < 3")
    found = identify_language(few, train_language_model(labelled.limit(0))).collect()
    assert [(r.lang_pred, r.score, r.accepted) for r in found] == [("und", 0.0, False)] * 3
    assert [r.score for r in score_quality(few, train_quality_net(labelled.limit(0))).collect()] == [0.5] * 3


def test_quality_of_held_out_texts(spark, labelled):
    net = train_quality_net(labelled.where("doc_id < 200"))
    got = score_quality(labelled.where("doc_id >= 200"), net)
    assert got.where("(score >= 0.5) = (label = 1)").count() >= 95
    odd = spark.createDataFrame([(None,), ("",), ("x",), ("long text " * 100_000,)], "text string")
    scores = [r.score for r in score_quality(odd, net).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert scores[0] == scores[1]


def test_label_at_the_end_of_a_long_text_counts(spark, labelled):
    net = train_quality_net(labelled)
    start = sentence(ALPHABETS["aa"], 3) * 20
    end = sentence(ALPHABETS["bb"], 3) * 20
    scores = [r.score for r in score_quality(spark.createDataFrame([(start,), (start + end,)], "text string"), net).collect()]
    assert scores[0] != scores[1]


def test_quality_labels_are_joined_by_document(labelled):
    net = fit_on_labels(labelled.select("doc_id", "text"), labelled.select("doc_id", F.col("label").alias("quality")))
    assert score_quality(labelled, net).where("(score >= 0.5) = (label = 1)").count() >= 285


def test_folds_and_samples(spark):
    df = spark.range(5000)
    folds = {r[0]: r[1] for r in df.groupBy(fold(F.col("id"), 5)).count().collect()}
    assert {*folds} == {0, 1, 2, 3, 4}
    assert bounded_sample(df, 1000).count() <= 1000
    assert bounded_sample(df, 5000).count() == 5000
    assert spark.range(1).select(fold(F.lit(None), 5)).first()[0] == 0

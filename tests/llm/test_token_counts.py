"""Token counts against the library's own encoding."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from geoloom.llm.token_counts import count_tokens

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public vocabulary files")

PARTS = [" ", "  ", "▁", "a", "word", "the", "\n", "\t", "é", "中", "🙂", "\0", "ing", "</s>", "<0x41>", "　", "​", ","]


@pytest.fixture(scope="module")
def model():
    with open(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", "rb") as file:
        return file.read()


def test_counts_equal_the_library(spark, model, prose):
    draw = random.Random(1)
    texts = [None, "", " ", prose(1, 5000), "x" * 100_000, "same", "same"]
    texts += ["".join(draw.choices(PARTS, k=draw.randint(1, 30))) for _ in range(2000)]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = count_tokens(df.withColumn("n_tokens", F.lit("old")), model, limit=9).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text)))
        assert r.over_limit == (r.n_tokens > 9)
    assert count_tokens(df.limit(0), model).count() == 0

"""Byte-level BPE against tiktoken, and packing against its own capacities."""

import base64
import json
import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from geoloom.llm.byte_bpe import SPLIT, Encoder, decode_ids, encode_texts
from geoloom.llm.packing import Capacity, best_fit, cut_documents, pack, pack_documents

TEXTS = [None, "", " ", "a", "banana bandana", "  two  spaces \n\n\t tab ", "naïve Käse 東京 🙂", "don't they're I'LL",
         "x" * 3000, "abab" * 500 + " 12345", "trailing  ", " odd space", "\x00\x01", "a\r\nb"]


@pytest.fixture(scope="module")
def lines():
    """A made-up vocabulary: all bytes, then a few merges."""
    tokens = [bytes([i]) for i in range(256)]
    tokens += [b"an", b"ban", b" b", b"ana", b"ab", b"abab", b"xx", b"xxxx", b" t", b"he", b"  ", b"th", b"the", b"\xc3\xa4"]
    return [base64.b64encode(t) + b" " + str(i).encode() for i, t in enumerate(tokens)]


def check_bytes(spark, lines, texts):
    reference = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=Encoder(lines).ranks, special_tokens={})
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in decode_ids(encode_texts(df, lines), lines).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert list(got[i].ids or []) == reference.encode_ordinary(text or "")
        assert bytes(got[i].decoded or b"") == (text or "").encode()


def test_ids_equal_the_usual_algorithm(spark, lines):
    check_bytes(spark, lines, TEXTS)
    df = spark.createDataFrame([], "text string")
    assert decode_ids(encode_texts(df, lines), lines).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public vocabulary files")
def test_ids_under_a_public_vocabulary(spark, prose):
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken", "rb") as file:
        check_bytes(spark, file.read().splitlines(), [*TEXTS, prose(1, 5000)])


@pytest.mark.parametrize("choice", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(choice):
    lengths = np.random.default_rng(2).integers(1, 101, 3000)
    limit = Capacity(tokens=100, documents=4, attention=6000, choice=choice)
    bins, offsets = best_fit(lengths, limit)
    for b in np.unique(bins):
        own = lengths[bins == b]
        if len(own) > 1:
            assert own.sum() <= 100 and len(own) <= 4 and (own ** 2).sum() <= 6000
        order = np.argsort(offsets[bins == b])
        assert offsets[bins == b][order].tolist() == [0, *own[order].cumsum()[:-1]]


def test_packing_wastes_little(spark):
    lengths = [int(x) for x in np.random.default_rng(4).integers(1, 2049, 4000)]
    df = spark.createDataFrame([(i, n, "old") for i, n in enumerate(lengths)], "doc_id long, length long, offset string")
    got = pack(df)
    sizes = got.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert got.count() == 4000
    assert max(r.n for r in sizes) <= 2048
    assert len(sizes) <= 1.02 * sum(lengths) / 2048 + 1
    assert pack(df.limit(0)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public vocabulary files")
def test_pieces_hold_the_tokenizer_ids(spark, prose):
    from tokenizers import Tokenizer
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    reference = Tokenizer.from_str(json.dumps(json.loads(definition)))
    texts = [*TEXTS, prose(1, 5000), "Hello, World... it's ÄÖÜ-straße", "﻿marḱ", "[CLS] <s> </s>"]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {}
    for r in cut_documents(df, definition).orderBy("doc_id", "piece").collect():
        assert r.start == len(found.get(r.doc_id, [])) and 1 <= r.length <= 2048
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.tokens, "<u4").tolist())
    reference.encode_special_tokens = True
    assert found == {i: [*reference.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    assert pack_documents(df).count() == sum(-(-len(ids) // 2048) for ids in found.values())

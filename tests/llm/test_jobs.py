"""Each job over a folder of small made-up tables: one row per input row, with the columns that users rely on."""

import base64
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
import tiktoken

from geoloom.llm import (
    ball_tree,
    byte_bpe,
    compression_rules,
    html_text,
    jaccard_join,
    language_id,
    license_scan,
    packing,
    quality_net,
    warc,
)
from tests.llm.test_search import brute_force
from tests.llm.test_texts import phrase_places

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public vocabulary files")
GERMAN = "der Fluss und die Brücke am Wald mit einem alten Haus für das Dorf"


@pytest.fixture(scope="module")
def texts():
    """Good English prose, poor German word lists, copies, licences and odd texts."""
    rng = np.random.default_rng(8)
    english = "the river and a bridge by that old house with some light for every village near it".split()
    found = {i: " ".join(rng.choice(english if i % 2 else GERMAN.split(), 80)) for i in range(240)}
    found |= {300: found[1], 301: found[1] + " end", 302: None, 303: "", 304: "1 2 !", 305: "MIT License, Apache License\nMIT license",
              306: "word " * 3000}
    return found


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts):
    root = tmp_path_factory.mktemp("jobs")
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    lang = lambda i: ("en" if i % 2 else "de") if i < 240 else None
    write("documents", [(i, t, lang(i), "web", len(t or "")) for i, t in texts.items()],
          "doc_id long, text string, lang string, source string, n_chars int")
    write("labels", [(i, i % 2, 0) for i in range(240)], "doc_id long, quality int, toxic int")
    rng = np.random.default_rng(9)
    write("embeddings", [(i, [float(x) for x in rng.normal(size=4)], i % 3) for i in range(150)] + [(200, [1.0] * 4, 1), (201, [1.0] * 4, 1),
          (250, None, 1), (300, [math.nan] * 4, 1)], "vec_id long, embedding array<float>, label int")
    page = f"<html><body><nav>Menu</nav><article><h1>River</h1><p>{texts[1]} &amp; more</p></article></body></html>"
    write("pages", [(1, "u1", page * 3), (2, "u2", page * 3), (3, "u3", page), (4, None, None), (5, "u5", ""), (6, "u6", page)],
          "page_id long, url string, html string")
    return str(root)


def rows(job, spark, folder, key="doc_id"):
    got = job(spark, folder).collect()
    by_key = {r[key]: r for r in got}
    assert len(by_key) == len(got)
    return by_key


def held_out(i, folds, fold):
    return zlib.crc32(str(i).encode()) % folds == fold


def test_nearest_vectors(spark, folder):
    vectors = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    got = ball_tree.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert {tuple(r) for r in got} == brute_force(vectors, [0, 50, 100, 200, 250, 300], 5) and len(got) == 20


def test_document_licenses(spark, folder, texts):
    got = rows(license_scan.document_licenses, spark, folder)
    assert got.keys() == texts.keys()
    for i, r in got.items():
        n, places = phrase_places(texts[i])
        starts, labels = [p for p, _ in places], {label for _, label in places}
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            n, len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        assert labels <= {*r.labels.split(",")} and 0 <= r.score <= 1


def test_document_quality(spark, folder, texts):
    got = rows(quality_net.document_quality, spark, folder)
    assert got.keys() == texts.keys()
    assert all(r.held_out == held_out(i, 5, 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for i, r in got.items())
    unseen = [r.predicted == i % 2 for i, r in got.items() if i < 240 and r.held_out]
    assert len(unseen) > 20 and np.mean(unseen) > 0.9


def test_document_languages(spark, folder, texts):
    got = rows(language_id.document_languages, spark, folder)
    assert got.keys() == texts.keys()
    assert all(r.held_out == held_out(i, 3, 1) and 0 <= r.score <= 1 for i, r in got.items())
    assert {got[i].lang_pred for i in (302, 303, 304)} == {"und"}
    unseen = [r.lang_pred == ("en" if i % 2 else "de") for i, r in got.items() if i < 240 and r.held_out]
    assert len(unseen) > 40 and np.mean(unseen) > 0.95


@needs_vocabulary
def test_packed_documents(spark, folder, texts):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    got = packing.packed_documents(spark, folder).collect()
    assert sorted((r.doc_id, r.piece) for r in got) == [(i, p) for i in sorted(ids) for p in range(-(-len(ids[i]) // 2048))]
    sequences = {}
    for r in got:
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert r.start == 2048 * r.piece and r.length == min(2048, len(ids[r.doc_id]) - r.start)
        assert r.ids_crc32 == zlib.crc32(np.array(piece, "<u4").tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= 1 + 1.05 * sum(map(len, ids.values())) / 2048


@needs_vocabulary
def test_document_tokens(spark, folder, texts):
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken", "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = rows(byte_bpe.document_tokens, spark, folder)
    sha = lambda data: hashlib.sha256(data).hexdigest()
    for i, text in texts.items():
        ids = library.encode_ordinary(text or "")
        assert tuple(got[i])[1:] == (len(ids), sha(",".join(map(str, ids)).encode()), sha((text or "").encode()))


def test_similar_documents(spark, folder, texts):
    got = rows(jaccard_join.similar_documents, spark, folder)
    assert got.keys() == texts.keys()
    assert got[1].class_id == got[300].class_id == got[301].class_id != got[3].class_id
    assert got[1].n_links == 2 and got[3].n_links == 0


def test_page_texts(spark, folder, texts):
    got = rows(html_text.page_texts, spark, folder, "page_id")
    one = f"River {texts[1]} & more"
    assert {i: r.text for i, r in got.items()} == {1: " ".join([one] * 3), 2: " ".join([one] * 3), 3: one, 4: "", 5: "", 6: one}
    assert all(r.n_chars == len(r.text) for r in got.values()) and got[3].url == "u3"


def test_archived_pages(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    got = rows(warc.archived_pages, spark, folder, "page_id")
    assert got.keys() == pages.keys()
    for i, payload in pages.items():
        last = max(j for j, other in pages.items() if other == payload) if len(payload) >= 1000 else i
        assert tuple(got[i])[1:] == (len(payload), hashlib.sha1(payload).hexdigest(), "response" if last == i else "revisit",
                                     None if last == i else last)
    assert any(r.record_type == "revisit" for r in got.values())


def test_document_rules(spark, folder, texts):
    got = rows(compression_rules.document_rules, spark, folder)
    assert got.keys() == texts.keys()
    for i, r in got.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[i] or "")
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) and not (r.base_failed and r.kept)
    assert got[306].n_repeat_words == 3000 and not got[306].kept

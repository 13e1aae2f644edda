"""Exact top-k search against brute force, and the similarity join against all pairs."""

import itertools
import math

import numpy as np
import pytest

from geoloom.llm import ball_tree, jaccard_join
from geoloom.llm.ball_tree import top_k
from geoloom.llm.jaccard_join import SKETCH, candidate_groups, drop_similar, shingles, similar_groups

VECTORS = "vec_id long, embedding array<float>"


def brute_force(rows, queries, k):
    """(query, rank, id, score) of the k best by comparing every pair."""
    fit = {}
    for i, v in rows:
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v):
            fit.setdefault(i, []).append([math.floor(256 * float(np.float32(x))) for x in v])
    found = set()
    for q in queries:
        for own in fit.get(q, [])[:1]:
            scores = sorted((-sum(map(int.__mul__, own, v)), i) for i, all_ in fit.items() if i != q for v in all_
                            if len(v) == len(own))
            found |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 50, "block_rows": 7, "sample_rows": 20}])
def test_top_k_equals_brute_force(spark, sizes):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(400)]
    # Ties, unusable vectors and one of another length.
    rows += [(1000 + i, rows[0][1]) for i in range(9)]
    rows += [(2000, None), (2001, [1.0] * 5 + [None]), (2002, [float("nan")] * 6), (2003, [math.inf] * 6), (2004, [])]
    df = spark.createDataFrame(rows, VECTORS)
    queries = [i for i, _ in rows if i % 50 == 0]
    got = top_k(df, df.where("vec_id % 50 = 0"), **sizes).select("query_id", "rank", "vec_id", "score").collect()
    assert {tuple(r) for r in got} == brute_force(rows, queries, 5)
    assert len(got) == len({(r.query_id, r.rank) for r in got})


def test_top_k_with_few_or_no_candidates(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], VECTORS)
    assert [tuple(r)[:4] for r in top_k(df, df.where("vec_id = 0")).select("query_id", "rank", "vec_id", "score").collect()] == [
        (0, 1, 1, 32768)]
    assert top_k(df.limit(0), df.limit(0)).count() == 0
    assert top_k(df, df.limit(0)).count() == 0


def test_top_k_ignores_extra_columns(spark):
    df = spark.createDataFrame([(i, [float(i)], "x", 1) for i in range(4)], VECTORS + ", score string, rank int")
    assert top_k(df, df.where("vec_id = 0"), k=2).count() == 2


def similarity(a, b):
    a, b = ({*shingles((t or "").encode()).tolist()} for t in (a, b))
    return len(a & b) / len(a | b)


def test_similar_groups_equal_all_pairs(spark, prose):
    texts = [prose(i, 80) for i in range(40)]
    for i in range(8):
        words = texts[i].split()
        texts += [" ".join([*words[:k], "changed", *words[k + 1:]]) for k in (0, 40, 79)] + [texts[i]]
    texts += [None, "", "", "one", "one", "One!", "long " * 50_000]
    linked = [{j for j, b in enumerate(texts) if j != i and similarity(a, b) >= 0.8} for i, a in enumerate(texts)]
    classes = list(range(len(texts)))
    for _ in texts:
        classes = [min(classes[i], *(classes[j] for j in linked[i])) if linked[i] else classes[i] for i in range(len(texts))]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in similar_groups(df).collect()}
    assert [got[i].class_id for i in range(len(texts))] == classes
    assert [got[i].n_links for i in range(len(texts))] == [*map(len, linked)]
    assert sum(r["first"] for r in got.values()) == len({*classes})


def test_large_group_of_near_copies_stays_whole(spark, prose):
    words = prose(5, 200).split()
    texts = [" ".join([*words[:i % 190], f"edit{i}", *words[i % 190 + 1:]]) for i in range(700)]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = similar_groups(df).collect()
    assert len(got) == 700
    assert {r.class_id for r in got} == {0}
    sample = range(0, 700, 100)
    exact = {i: sum(similarity(texts[i], t) >= 0.8 for t in texts) - 1 for i in sample}
    assert {r.doc_id: r.n_links for r in got if r.doc_id in exact} == exact


def test_items_of_deeply_split_buckets_get_the_runs_that_their_depth_needs(spark, monkeypatch):
    # A pair at the threshold shares one child bucket on average, so this is how often a run finds it five splits down.
    once = 1.0
    for _ in range(5):
        once = 1 - math.exp(-once)
    df = spark.createDataFrame([(i, [i] * SKETCH) for i in range(4)], "item long, sketch array<int>")
    searched = []

    def search(sketches, runs, *_):
        searched.append((runs, sorted(r["item"] for r in sketches.collect())))
        deep = {3: df.where("item < 3").select("item"), 5: df.where("item < 2").select("item")} if len(searched) == 1 else {}
        return [df.select("item", df["item"].cast("string").alias("group"))], deep

    monkeypatch.setattr(jaccard_join, "_search", search)
    candidate_groups(df, "unused", 0.8, 0.99)
    (first, everything), (more, deep) = searched
    assert (everything, deep) == ([0, 1, 2, 3], [0, 1, 2])
    assert (first.start, first.stop) == (0, more.start)
    assert 1 - (1 - once)**more.stop >= 0.99 > 1 - (1 - once)**first.stop


def test_drop_similar_keeps_one_row_of_each_class_with_all_columns(spark, prose):
    a, b = prose(1), prose(2)
    rows = [(1, a, 10, "x"), (1, a, 10, "x"), (2, a, 11, "y"), (3, b, 12, None), (None, None, 13, "z"), (4, "", 14, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, rows long, own_key string")
    got = drop_similar(df)
    assert got.columns == df.columns
    kept = [tuple(r) for r in got.collect()]
    assert len(kept) == 3
    assert {*kept} <= {*rows}
    assert {k[1] or "" for k in kept} == {a, b, ""}
    assert drop_similar(df.limit(0)).count() == 0


def test_shingles_of_short_texts():
    assert len(shingles(b"one two three")) == 1
    assert shingles(b"One, two three").tolist() == shingles(b"one two THREE").tolist()
    assert len(shingles(b"a b c d e f")) == 2
    assert not {*itertools.chain(shingles(b""))} & {*shingles(b"!")}


def test_top_k_searches_few_cells_of_clustered_vectors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ball_tree, "new_run_root", lambda *_: str(tmp_path))
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(20, 8)) * 10
    rows = [(i, [float(x) for x in middles[i % 20] + rng.normal(size=8) / 10]) for i in range(2000)]
    df = spark.createDataFrame(rows, VECTORS)
    got = top_k(df, df.where("vec_id % 50 = 7"), shard_rows=100).collect()
    assert {tuple(r) for r in got} == brute_force(rows, [i for i, _ in rows if i % 50 == 7], 5)
    searched = spark.read.parquet(*map(str, tmp_path.glob("asked*"))).selectExpr("sum(size(cells))").first()[0]
    assert 40 <= searched <= 40 * 3

"""Hard negatives against a comparison of every pair, and packed products against plain ones."""

import math

import numpy as np
import pytest

from geoloom.llm.hard_negatives import PackedRows, mine_hard_negatives

VECTORS = "vec_id long, embedding array<double>, label int"


def brute_force(rows, anchors, positives=5, negatives=10):
    fit = {(i, tuple(v), label) for i, v, label in rows
           if None not in (i, v, label) and v and all(x is not None and math.isfinite(x) for x in v)}
    numbers = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in fit]
    found = set()
    for anchor, own, label in numbers:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(map(int.__mul__, own, v)), i, other) for i, v, other in numbers if len(v) == len(own) and i != anchor)
        for positive, i, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [s for s in scored if s[2] != label and -30 * positive <= -100 * s[0] <= -90 * positive]
            found |= {(anchor, i, rank, j, -positive, -score) for rank, (score, j, _) in enumerate(hard[:negatives], 1)}
    return found


@pytest.mark.parametrize("options", [{}, {"block_numbers": 400}])
def test_equals_brute_force(spark, options):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(0.3, 0.3, 6)], int(rng.integers(0, 3))) for i in range(300)]
    # Ties, repeated rows, unusable vectors, rows without a label or id, one of another length, and a label of its own.
    rows += [(400 + i, rows[0][1], i % 3) for i in range(30)] + rows[:20]
    rows += [(500, None, 1), (501, [1.0, None] * 3, 1), (502, [math.nan] * 6, 1), (503, [math.inf] * 6, 1), (504, [], 1),
             (505, rows[1][1], None), (None, rows[1][1], 1), (510, [1.0], 1), (520, rows[2][1], 9)]
    df = spark.createDataFrame(rows, VECTORS)
    got = [tuple(r) for r in mine_hard_negatives(df, df.where("vec_id % 10 = 0"), **options).collect()]
    assert len(got) == len({*got}) > 500
    assert {*got} == brute_force(rows, {i for i, *_ in rows if i is not None and i % 10 == 0})


def test_few_or_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0], 1, 5), (1, [1.0], 1, 5), (2, [0.5], 2, 5)], VECTORS + ", rank int")
    assert [tuple(r) for r in mine_hard_negatives(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert mine_hard_negatives(df, df.limit(0)).count() == 0
    assert mine_hard_negatives(df.limit(0), df.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [0, 1, 300, 10**6, 10**8])
def test_packed_products_are_exact(spread):
    """Small numbers share a double, large ones an unbounded integer."""
    rng = np.random.default_rng(5)
    rows, anchors = (np.floor(rng.uniform(-spread, spread / 2, (n, 9))) for n in (37, 5))
    packed = PackedRows(rows, anchors)
    assert packed.fields > 1
    assert packed.scores(anchors).tolist() == (anchors.astype(np.int64) @ rows.T.astype(np.int64)).tolist()

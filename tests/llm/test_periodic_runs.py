"""Periodic runs against a comparison of every text with itself at every distance."""

import random

import pytest

from geoloom.llm.periodic_runs import find_runs, runs_of


def brute_force(words, least):
    """(start, length, period) of every run, by trying each period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def periodic_texts(seed):
    """Made-up texts of few different words: random, Fibonacci and nested repeats."""
    draw = random.Random(seed)
    letters = [b"%d" % i for i in range(draw.choice([1, 2, 3, 50]))]
    yield draw.choices(letters, k=draw.randint(0, 200))
    short, long = [b"a"], [b"a", b"b"]
    while len(long) < 150:
        short, long = long, long + short
    yield long[draw.randint(0, 20):]
    words = []
    while len(words) < 250:
        again = words[-draw.randint(1, 60):] if words and draw.random() < 0.4 else draw.choices(letters, k=draw.randint(1, 30))
        words += again * draw.choice([1, 1, 2, 3, 12])
        words = words[:len(words) - draw.choice([0, 0, 1, 2])]
    yield words


@pytest.mark.parametrize("least", [1, 12])
def test_runs_equal_brute_force(least):
    texts = [t for seed in range(60) for t in periodic_texts(seed)]
    # Two stretches of one small period that meet out of step form a run of every odd period.
    texts += [[b"a", b"b"] * 20 + [b"a"] + [b"a", b"b"] * 25, []]
    rows, owner = runs_of(texts, least)
    got = [[] for _ in texts]
    for row, text in zip(rows.tolist(), owner, strict=True):
        got[text].append(tuple(row))
    assert got == [brute_force(t, least) for t in texts]


def test_columns(spark):
    twice = "one two three four five six "
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "plain words"), (5, f"x {twice * 3}y"), (6, "é é " * 12), (6, "é é " * 12)]
    df = spark.createDataFrame([(i, t, "old", 0) for i, t in rows], "doc_id long, text string, runs string, `a.b` int")
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(df).collect()), key=str)
    # A no-break space parts no words.
    same = (6, 12, [(0, 12, 1)], "é é")
    assert got == [(1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 2, [], "plain words"),
                   (5, 20, [(1, 18, 6)], f"x {twice}y"), same, same]
    assert find_runs(df).columns == ["doc_id", "text", "a.b", "n_words", "runs", "collapsed"]
    assert find_runs(df.limit(0)).count() == 0


def test_very_long_text(spark):
    words = " ".join(str(i * i) for i in range(100_000))
    got = find_runs(spark.createDataFrame([(f"{words} {words}",)], "text string")).first()
    assert [tuple(r) for r in got.runs] == [(0, 200_000, 100_000)] and got.collapsed == words

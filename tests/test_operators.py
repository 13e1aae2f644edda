"""Operators on small built rows, including odd ones, checked against brute force."""

import datetime as dt
import random

import pytest

from geoloom.operators.columns import clean_columns, flatten, stamp_ingestion_date
from geoloom.operators import graph
from geoloom.operators.graph import connected_components, transitive_closure
from geoloom.operators.history import (
    changes_between_days,
    day_sequence,
    latest_per_key,
    validity_intervals,
    version_sets,
)


def test_flatten_keeps_rows_and_nulls(spark):
    df = spark.createDataFrame(
        [(1, {"id": 2, "sub": {"x": "a"}}, [1]), (1, {"id": 2, "sub": {"x": "a"}}, [1]), (2, None, None)],
        "id bigint, `home-nation` struct<id:bigint, sub:struct<x:string>>, arr array<int>")
    flat = flatten(df)
    assert flat.columns == ["id", "home-nation_id", "home-nation_sub_x", "arr"]
    assert flat.count() == 3
    assert flat.where("id = 2").first()["home-nation_sub_x"] is None
    assert clean_columns(flat).columns == ["id", "homenation_id", "homenation_sub_x", "arr"]


def test_stamp(spark):
    df = spark.createDataFrame([(1,)], "id int")
    out = stamp_ingestion_date(df, "2025-10-5")
    assert out.columns[-1] == "ingestion_date" and out.first()[-1] == dt.date(2025, 10, 5)
    with pytest.raises(ValueError):
        stamp_ingestion_date(out.withColumnRenamed("ingestion_date", "Ingestion_Date"), "2025-10-05")
    with pytest.raises(ValueError):
        stamp_ingestion_date(df, "2025-13-45")


def test_latest_per_key_matches_sort(spark):
    random.seed(3)
    rows = [(random.randint(1, 5), random.randint(1, 3), random.choice(["a", "b", None]),
             random.choice([1, 2, None])) for _ in range(200)]
    df = spark.createDataFrame(rows, "k int, o int, s string, v int")
    got = {r.k: (r.o, r.s, r.v) for r in latest_per_key(df, "k", ["o"], ["s", "v"]).collect()}

    def key(r):
        return (-r[1], r[2] is None, r[2] or "", r[3] is None, r[3] or 0)
    want = {}
    for r in sorted(rows, key=key):
        want.setdefault(r[0], (r[1], r[2], r[3]))
    assert got == want


def test_components_of_many_items_broadcast_nothing(spark, monkeypatch, capsys):
    monkeypatch.setattr(graph, "MOST_BROADCAST", 2, raising=False)
    df = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c")], "item long, group string")
    checkpoint = type(df).checkpoint

    def explained(self, *args, **kwargs):
        self.explain()
        return checkpoint(self, *args, **kwargs)

    monkeypatch.setattr(type(df), "checkpoint", explained)
    assert {(r.item, r.component) for r in connected_components(df).collect()} == {(1, 1), (2, 1), (3, 1), (4, 4)}
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_intervals_and_changes(spark):
    d = [dt.date(2025, 1, i) for i in range(1, 6)]
    rows = [(1, d[0], "a"), (1, d[1], "a"), (1, d[2], "b"), (1, d[4], "b"),
            (2, d[0], "x"), (2, d[0], "y"), (2, d[1], "x"), (3, d[3], "z")]
    df = spark.createDataFrame(rows, "id int, day date, v string")
    sets = version_sets(df, "id", "day", ["v"])
    days = day_sequence(df.select("day").distinct())
    iv = {(r.id, r.valid_from, r.valid_to, len(r.versions), r.is_current)
          for r in validity_intervals(sets, "id", "day", days).collect()}
    assert iv == {(1, d[0], d[1], 1, False), (1, d[2], d[2], 1, False), (1, d[4], d[4], 1, True),
                  (2, d[0], d[0], 2, False), (2, d[1], d[1], 1, False), (3, d[3], d[3], 1, False)}
    ch = {(r.day, r.id, r.change) for r in changes_between_days(sets, "id", "day", days).collect()}
    assert ch == {(d[1], 2, "changed"), (d[2], 1, "changed"), (d[2], 2, "removed"), (d[3], 1, "removed"),
                  (d[3], 3, "added"), (d[4], 1, "added"), (d[4], 3, "removed")}


def test_connected_components_brute_force(spark):
    random.seed(7)
    pairs = [(random.randint(1, 60), f"g{random.randint(1, 25)}") for _ in range(70)]
    df = spark.createDataFrame(pairs, "item long, group string")
    got = {r.item: r.component for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for item, g in pairs:
        a, b = find(("i", item)), find(("g", g))
        if a != b:
            parent[a] = b
    comps = {}
    for item, _ in pairs:
        comps.setdefault(find(("i", item)), set()).add(item)
    want = {i: min(c) for c in comps.values() for i in c}
    assert got == want


def test_transitive_closure_brute_force(spark):
    edges = [(1, 2), (2, 3), (3, 4), (1, 5), (5, 4), (6, 7), (7, 6)]
    df = spark.createDataFrame(edges, "node int, parent int")
    got = {(r.node, r.ancestor): r.depth for r in transitive_closure(df).collect()}
    want = {}
    for s in {a for a, _ in edges}:
        frontier, depth, seen = {s}, 0, {}
        while frontier:
            depth += 1
            nxt = {p for n in frontier for (a, p) in edges if a == n}
            for p in nxt:
                seen.setdefault(p, depth)
            frontier = {p for p in nxt if seen[p] == depth}
        for p, dd in seen.items():
            want[(s, p)] = dd
    assert got == want

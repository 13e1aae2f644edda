"""Batch verdicts, schema inference and typed landing on built bodies, odd ones included."""

import pytest
from pyspark.sql import functions as F

from geoloom.operators.batches import (
    batch_verdicts,
    clashes_of,
    column_stats,
    data_type,
    landing_schemas,
    parse_batches,
    signature_leaves,
    with_spelling,
)

# made-up response bodies for the test, some deliberately broken
BODIES = [
    (1, '[{"id":1,"nome":"A","uf":{"id":61,"sigla":"QA"}},{"id":2,"nome":null,"uf":{"id":62,"sigla":"QB"}}]'),
    (2, "[]"),
    (3, "[{'id':1}]"),
    (4, '[{"id":1},7]'),
    (5, '[{"uf_id":1,"uf":{"id":2}}]'),
    (6, '[{}]'),
    (7, '{"id":9,"n":1.5,"flag":true,"tags":["a","b"]}'),
    (8, '[{"id":3,"n":2,"uf":"QX"}]'),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, b, "t") for i, b in BODIES], "fetch_id long, body string, table_name string")
    return parse_batches(df)


def test_verdicts(parsed):
    v = {r.fetch_id: (r.verdict, r.n_rows, r.n_columns, r.offending) for r in batch_verdicts(parsed, ["fetch_id"]).collect()}
    assert v == {
        1: ("accepted", 2, 4, []), 2: ("rejected_empty", 0, 0, []), 3: ("rejected_malformed", 0, 0, []),
        4: ("rejected_malformed", 0, 0, []), 5: ("rejected_collision", 1, 1, ["uf_id"]), 6: ("rejected_empty", 1, 0, []),
        7: ("accepted", 1, 4, []), 8: ("accepted", 1, 3, []),
    }


def test_batches_with_several_signatures(spark):
    # made-up response bodies for the test
    bodies = [(1, '[{"a":1,"b.c":2},{"a":"x","d":{"e":1}},{"a":2,"b.c":3}]'), (2, '[{"f":1},{"f_g":1,"f":{"g":2}}]')]
    df = parse_batches(spark.createDataFrame(bodies, "fetch_id long, body string"))
    found = batch_verdicts(df, ["fetch_id"]).drop("shape").collect()
    assert sorted(map(tuple, found)) == [
        (1, 3, 3, 6, "accepted", []), (2, 2, 2, 3, "rejected_collision", ["f_g"])]


def test_batches_collect_no_column_descriptions(parsed):
    # Descriptions would fill a task that checks many batches, so they are looked up after the last aggregation.
    plan = batch_verdicts(parsed, ["fetch_id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert plan.index("ArrowEvalPython") < plan.index("Aggregate")


def test_types_and_landing(parsed):
    ok = parsed.where(F.col("fetch_id").isin(1, 7, 8))
    stats = column_stats(ok, ["table_name"])
    t = {r.column: (r.t, r.non_null) for r in stats.select("column", data_type().alias("t"), "non_null").collect()}
    assert t["id"] == ("bigint", 4)
    assert t["n"] == ("double", 2)
    assert t["flag"] == ("boolean", 1)
    assert t["tags"] == ("array", 1)
    assert t["uf"] == ("string", 1)          # scalar in one record, object in others
    assert t["uf_id"] == ("bigint", 2)
    assert t["nome"] == ("string", 1)
    [schema] = landing_schemas(stats)
    got = {r.fetch_id: r.asDict() for r in ok.select("fetch_id", *[c.expr() for c in schema.columns]).collect()}
    assert got[8]["uf"] == "QX" and got[8]["uf_id"] is None
    assert got[7]["tags"] == ["a", "b"] and got[7]["n"] == 1.5


def test_leaves_of_records(spark):
    bodies = ['[{"a":{"b":{"c":1}},"z":2}]', '{"id":1,"t":[{"K-1":1}],"e":{},"n":null}', "[{}]", '{"a>`b: c":{"1":{"d, e":1}}}']
    df = parse_batches(spark.createDataFrame([*enumerate(bodies)], "i int, body string"))
    got = sorted((r.i, *path) for r in df.collect() for path, _, _ in signature_leaves(r.signature))
    assert got == [(0, "a", "b", "c"), (0, "z"), (1, "id"), (1, "n"), (1, "t"), (3, "a>`b: c", "1", "d, e")]


def test_kinds_of_values(spark):
    kinds = {"1": "int", "1.0": "frac", "1.5": "frac", "1e3": "frac", "12345678901234567890": "big", "-9223372036854775808": "int",
             "null": "null", "true": "bool", '"DOUBLE>"': "str", "[[1.5]]": "array"}
    df = parse_batches(spark.createDataFrame([(k, f'{{"`DOUBLE>": {k}, "x": 1.25}}') for k in kinds], "k string, body string"))
    leaves = {r.k: [*signature_leaves(r.signature)] for r in df.collect()}
    assert {k: found[0][1] for k, found in leaves.items()} == kinds
    assert all(found[0][0] == ("`DOUBLE>",) and found[1][1] == "frac" for found in leaves.values())


def test_numbers_in_text_columns_keep_their_spelling(spark):
    values = ['"text"', "1.50", "1e3", '[1, "1", 2.50]', '["1", 1]', "12345678901234567890.0", r'"a \" 7.10"', "null", "-7", "true"]
    bodies = [(i, f'[{{"v": {v}, "in": {{"n": 1.50, "t": [{i}.0]}}}}]', "t") for i, v in enumerate(values)]
    df = parse_batches(spark.createDataFrame(bodies, "fetch_id long, body string, table_name string"))
    [schema] = landing_schemas(column_stats(df, ["table_name"]))
    rows = with_spelling(df, ["fetch_id"], schema.columns).select("fetch_id", *[c.expr() for c in schema.columns]).collect()
    assert {r.fetch_id: r.v for r in rows} == dict(enumerate(
        ["text", "1.50", "1e3", '[1,"1",2.50]', '["1",1]', "12345678901234567890.0", 'a " 7.10', None, "-7", "true"]))
    assert {r.fetch_id: r.in_t for r in rows} == {i: [f"{i}.0"] for i in range(len(values))}
    assert {r.in_n for r in rows} == {1.5}


def test_only_clashing_columns_leave_the_parser(spark):
    usual, clashing = "OBJECT<a: BIGINT, b: OBJECT<c: STRING>>", "OBJECT<a: BIGINT, b: OBJECT<c: STRING>, b_c: STRING>"
    df = spark.createDataFrame([(usual,), (clashing,), (None,)], "signature string")
    found = df.select("signature", clashes_of("signature").alias("c")).collect()
    assert {r.signature: [(c.column, sorted(c.paths)) for c in r.c] for r in found} == {
        usual: [], None: [], clashing: [("b_c", [["b", "c"], ["b_c"]])]}


def test_columns_are_described_once_for_each_signature(parsed):
    plan = column_stats(parsed, ["table_name"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_only_bodies_whose_spelling_matters_are_kept(spark):
    bodies = ['[{"id":1,"n":"1.50"},{"id":2}]', '[{"id":1},{"id":1.50}]', '[{"id":[1]}]', "[]", "[1.5]"]
    df = parse_batches(spark.createDataFrame([*enumerate(bodies)], "i int, body string"))
    assert {(r.i, r.record_index): r.body for r in df.where("body is not null").collect()} == {(1, 0): bodies[1], (2, 0): bodies[2]}

"""Column functions: run dates, name cleaning, name keys, JSON shapes and leaves."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geoloom.functions.dates import parse_date_parts, parse_run_date, spellings, to_run_date
from geoloom.functions.json import (
    allow_repeated_keys,
    body_shape,
    parse_body,
)
from geoloom.functions.mentions import letters_key, split_mention
from geoloom.functions.names import NameCollisionError, clean_name, cleaned_mapping, name_key_text


def test_run_dates(spark):
    cases = {"2025-10-05": dt.date(2025, 10, 5), "2025-10-5": dt.date(2025, 10, 5),
             "2025-13-45": None, "2025-02-30": None, " 2025-10-05": None, "25-10-05": None,
             "2025/10/05": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", parse_run_date("s").alias("d")).collect()}
    assert got == cases


def test_date_parts(spark):
    df = spark.createDataFrame([("2025", "10", "5"), ("2025", "13", "45"), ("2025", "1", "01")], "y string, m string, d string")
    got = [r[0] for r in df.select(parse_date_parts("y", "m", "d")).collect()]
    assert got == [dt.date(2025, 10, 5), None, dt.date(2025, 1, 1)]


def test_driver_dates():
    assert to_run_date("2025-10-5") == dt.date(2025, 10, 5)
    with pytest.raises(ValueError):
        to_run_date("2025-13-45")
    assert spellings(dt.date(2025, 1, 5)) == ["2025-01-05", "2025-01-5", "2025-1-05", "2025-1-5"]


@pytest.mark.parametrize("raw,clean", [
    (" Name ", "name"), ("home-nation_ID", "homenation_id"), ("unit price ($)", "unitprice"),
    ("a.b", "ab"), ("Região", "região"), ("2020 total", "2020total"), ("x" * 301, "x" * 300),
])
def test_clean_name(raw, clean):
    assert clean_name(raw) == clean
    assert clean_name(clean_name(raw)) == clean_name(raw)


def test_clean_collisions():
    with pytest.raises(NameCollisionError, match="a-b"):
        cleaned_mapping(["a-b", "ab"])
    with pytest.raises(NameCollisionError, match="%"):
        cleaned_mapping(["%", "id"])


def test_name_key():
    nfd = "São Paulo"  # decomposed accent
    assert name_key_text("  SÃO   Paulo ") == "sao paulo"
    assert name_key_text(nfd) == "sao paulo"
    assert name_key_text("Pau d'Alho") == "pau d'alho"


def test_mentions():
    assert split_mention("Sta. Lúcia - qa", None) == ("santa lucia", "QA")
    assert split_mention("  s. pedro/xb ", "QA") == ("sao pedro", "XB")
    assert split_mention("N. Era", "qc") == ("nova era", "QC")
    assert split_mention("Lagoa", None) == ("lagoa", None)
    assert letters_key("ab c") == letters_key("ba c") == "abc"


SHAPES = {
    '[{"id":1},{"id":2}]': "array", '{"id":1}': "object", '{"items":[{"id":1},{"id":2}]}': "object",
    "[]": "empty", "{}": "empty", "null": "empty", '""': "empty", "0": "empty", "false": "empty",
    "[{}]": "array", "5": "scalar", '"x"': "scalar", "true": "scalar",
    '[{"id":1},{"id"': "invalid_json", "[{'id':1}]": "invalid_json", '[{"id":1},7]': "mixed_array",
}


def test_shapes(spark):
    df = spark.createDataFrame([(k,) for k in SHAPES], "body string")
    got = {r.body: r.s for r in df.select("body", body_shape(parse_body(F.col("body")), F.col("body")).alias("s")).collect()}
    slow = {r.body: r.s for r in df.select("body", body_shape(parse_body(F.col("body"))).alias("s")).collect()}
    assert slow == SHAPES
    assert got == SHAPES


def test_body_must_be_one_document(spark):
    bodies = {'{"id":1}{"id":2}': False, '[{"id":1}] garbage': False, '[{"id":1}]]': False, "1, 2": False, '1}, {"a": 1': False,
              '1,"b":2': False, "": False, ' {"a": 1, "a": 2}\n': True, "null": True, "[]": True}
    allow_repeated_keys(spark)
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r.body: r.v is not None for r in df.select("body", parse_body(F.col("body")).alias("v")).collect()}
    assert got == bodies

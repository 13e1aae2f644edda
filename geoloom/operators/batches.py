"""Response bodies as batches of records: parsed once, described by signatures, landed with types.

A batch is one response body. :func:`parse_batches` parses it and gives one row per
record, each with its signature: the record's keys and value types as one line of
text. Records of one feed share a handful of signatures, so what a batch holds (its
columns, their types, names that collide) is worked out per signature and never by
walking through every record again.

Columns are leaves: key paths through nested objects (arrays are not entered), joined
with ``_`` and cleaned. The only driver-side step is reading the small per-table
schemas that the landing projections are built from.
"""

from __future__ import annotations

import datetime as _dt
import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from geoloom.functions.json import allow_repeated_keys, body_shape, json_path, parse_body, records_array
from geoloom.functions.names import clean_name

MALFORMED_SHAPES = ("invalid_json", "scalar", "mixed_array")
#: Kinds of values that decide a column's type; null values decide nothing.
KINDS = ("int", "big", "frac", "bool", "array", "str")


def parse_bodies(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``_v`` (variant body) and ``shape``."""
    allow_repeated_keys(df.sparkSession)
    return (df.withColumn("_v", parse_body(F.col(body_col)))
            .withColumn("shape", body_shape(F.col("_v"), F.col(body_col))))


def signature(types: Column) -> Column:
    """A record's schema without the types of numbers with a fraction, so their digits don't matter."""
    short = F.regexp_replace(types, r"(`(?:[^`]|``)*+`)|(?:DECIMAL\((?!(?:19|[23]\d),0\))[^)]*\)|DOUBLE|FLOAT)(?=[,>])", "$1")
    return F.when(_holds(types, "DECIMAL", "DOUBLE", "FLOAT"), short).otherwise(types)


def _holds(text: Column, *words: str) -> Column:
    return functools.reduce(lambda a, b: a | b, [text.contains(w) for w in words])


def parse_batches(bodies: DataFrame) -> DataFrame:
    """One row per record of every body, or one row with null record columns for a body that gives none.

    Adds shape, record_index (from 0), record (a variant) and signature. The body
    itself stays in its first row only, and only if it holds fractions, long integers
    or arrays, whose spelling the records do not keep.
    """
    others = [F.col(c) for c in bodies.columns if c != "body"]
    typed = F.transform(records_array(F.col("_v"), F.col("shape")), lambda r: F.struct(
        r.alias("record"), F.schema_of_variant(r).alias("types")))
    batches = parse_bodies(bodies).select(*others, "body", "shape", typed.alias("_records"))
    spelled = F.exists("_records", lambda r: _holds(r["types"], "DECIMAL", "DOUBLE", "FLOAT", "ARRAY"))
    rows = batches.select(*others, F.when(spelled, F.col("body")).alias("body"), "shape",
                          F.posexplode_outer("_records").alias("record_index", "_r"))
    return rows.select(*others, F.when(F.col("record_index") == 0, F.col("body")).alias("body"), "shape", "record_index",
                       F.col("_r.record").alias("record"), signature(F.col("_r.types")).alias("signature"))


# --- what a signature says ------------------------------------------------------------

_NAME = re.compile(r"(?:`((?:[^`]|``)*)`|([^`:]+)): ")
_BRACKET = re.compile(r"`(?:[^`]|``)*`|[<>]")
_TYPE = re.compile(r"DECIMAL\(\d+,\d+\)|\w*")
_KIND_OF_TYPE = {"BIGINT": "int", "": "frac", "BOOLEAN": "bool", "STRING": "str", "VOID": "null"}
#: Arrays that hold no numbers whose spelling could get lost.
_PLAIN_ARRAY = re.compile(r"(?:ARRAY<)+(?:BIGINT|STRING|BOOLEAN|VOID)>+")


def signature_leaves(text: str | None) -> Iterator[tuple[tuple[str, ...], str, bool]]:
    """Key path and kind of every leaf of a record, and whether the value may be spelled in several ways."""
    path: list[str] = []
    at = len("OBJECT<") if (text or "").startswith("OBJECT<") else len(text or "")
    while at < len(text or ""):
        if text[at] == ">":
            path, at = path[:-1], at + 1
        elif text.startswith(", ", at):
            at += 2
        else:
            name = _NAME.match(text, at)
            own, at = name[2] if name[1] is None else name[1].replace("``", "`"), name.end()
            if text.startswith("OBJECT<", at):
                path, at = [*path, own], at + len("OBJECT<")
                continue
            end = _TYPE.match(text, at).end()
            if text[at:end] == "ARRAY":
                depth = 0
                for mark in _BRACKET.finditer(text, end):
                    depth += {"<": 1, ">": -1}.get(mark[0], 0)
                    if not depth:
                        break
                kind, spelled, end = "array", not _PLAIN_ARRAY.fullmatch(text, at, mark.end()), mark.end()
            else:
                kind = _KIND_OF_TYPE.get(text[at:end], "big")
                spelled = kind in ("big", "frac")
            yield (*path, own), kind, spelled
            at = end


@functools.lru_cache(4096)
def signature_columns(text: str | None) -> list[dict]:
    """Each column of a record: its key paths, their kinds and whether the spelling of a value matters."""
    found: dict[str, dict] = {}
    for path, kind, spelled in signature_leaves(text):
        name = clean_name("_".join(path))
        own = found.setdefault(name, {"column": name, "paths": [], "kinds": [], "spelled": False})
        own["paths"].append(path)
        own["kinds"].append(kind)
        own["spelled"] |= spelled
    return [*found.values()]


_PATHS = T.ArrayType(T.ArrayType(T.StringType()))
_COLUMNS = T.ArrayType(T.StructType([
    T.StructField("column", T.StringType()), T.StructField("paths", _PATHS), T.StructField("kinds", T.ArrayType(T.StringType())),
    T.StructField("spelled", T.BooleanType())]))


@F.arrow_udf(_COLUMNS)
def columns_of(signatures: pa.Array) -> pa.Array:
    """:func:`signature_columns` of a column of signatures."""
    return pa.array(map(signature_columns, signatures.to_pylist()), to_arrow_type(_COLUMNS))


# Spark would move filters on the columns below the aggregation, and so describe every record instead of every signature.
columns_of = columns_of.asNondeterministic()


_CLASHES = T.ArrayType(T.StructType([T.StructField("column", T.StringType()), T.StructField("paths", _PATHS)]))


@F.arrow_udf(_CLASHES)
def clashes_of(signatures: pa.Array) -> pa.Array:
    """Only the columns that several key paths of a record clean to, so usual records return nothing."""
    clashes = functools.lru_cache(4096)(lambda text: [c for c in signature_columns(text) if len(c["paths"]) > 1])
    return pa.array(map(clashes, signatures.to_pylist()), to_arrow_type(_CLASHES))


@functools.lru_cache(4096)
def signature_names(signatures: frozenset[str | None]) -> dict:
    """Number of columns that records with these signatures have together, and the names that collide or hold a dot."""
    columns = [c for text in signatures for c in signature_columns(text)]
    names = {c["column"] for c in columns}
    return {"n_columns": len(names), "collided": sorted({c["column"] for c in columns if len(c["paths"]) > 1}),
            "dotted": sorted(name for name in names if "." in name)}


_NAMES = T.StructType([
    T.StructField("n_columns", T.IntegerType()), T.StructField("n_leaves", T.LongType()),
    T.StructField("collided", T.ArrayType(T.StringType())), T.StructField("dotted", T.ArrayType(T.StringType()))])


@F.arrow_udf(_NAMES)
def names_of(batches: pa.Array) -> pa.Array:
    """:func:`signature_names` of batches, given as lists of signatures with their number of records, and the leaves of all records."""
    leaves = functools.lru_cache(4096)(lambda text: sum(len(c["paths"]) for c in signature_columns(text)))
    return pa.array([signature_names(frozenset(s["signature"] for s in batch)) | {
        "n_leaves": sum(s["records"] * leaves(s["signature"]) for s in batch)} for batch in batches.to_pylist()], to_arrow_type(_NAMES))


# Spark would otherwise call it once for each of its fields.
names_of = names_of.asNondeterministic()


def signature_counts(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., shape, signature, records): how many records of a batch or a group of batches have each signature."""
    return parsed.groupBy(*keys, "shape", "signature").agg(F.count("record_index").alias("records"))


def profile(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., shape, records, columns) for every signature among the records of a batch or a group of batches."""
    return signature_counts(parsed, keys).withColumn("columns", columns_of("signature")).drop("signature")


def collisions(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., record_index, column, key_paths) where two or more key paths clean to one column."""
    named = parsed.where("record_index is not null").select(*keys, "record_index", F.explode(clashes_of("signature")).alias("c"))
    return named.select(*keys, "record_index", "c.column", F.array_sort(
        F.array_distinct(F.transform("c.paths", lambda p: F.array_join(p, ".")))).alias("key_paths"))


def batch_verdicts(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Per batch: shape, n_rows, n_columns, n_leaves, verdict and the offending columns.

    Verdicts, first failing check: ``rejected_malformed`` (invalid JSON, a
    top-level scalar or a non-object array element), ``rejected_empty`` (no
    records or no columns), ``rejected_collision`` (two key paths of a record
    clean to one name), ``rejected_dotted`` (a column name holds '.'), else
    ``accepted``. ``offending`` names the columns that collide or hold a dot.
    """
    # Only signatures are collected: the columns they stand for take many times their memory in every batch.
    batches = signature_counts(parsed, keys).groupBy(*keys).agg(
        F.first("shape").alias("shape"), F.sum("records").alias("n_rows"),
        F.collect_list(F.struct("signature", "records")).alias("signatures"))
    found = batches.withColumn("names", names_of("signatures")).select(*keys, "shape", "n_rows", "names.*")
    verdict = (
        F.when(F.col("shape").isin(*MALFORMED_SHAPES), F.lit("rejected_malformed"))
        .when((F.col("n_rows") == 0) | (F.col("n_columns") == 0), F.lit("rejected_empty"))
        .when(F.size("collided") > 0, F.lit("rejected_collision"))
        .when(F.size("dotted") > 0, F.lit("rejected_dotted"))
        .otherwise(F.lit("accepted"))
    )
    return found.select(*keys, "shape", "n_rows", "n_columns", "n_leaves", verdict.alias("verdict"),
                        F.when(F.size("collided") > 0, F.col("collided")).otherwise(F.col("dotted")).alias("offending"))


# --- column types ----------------------------------------------------------------------

def column_stats(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., column, non_null, one flag per kind, spelled, paths): what types are chosen from.

    Statistics of several groups combine into those of all: see :func:`merged_stats`.
    Records in which two key paths clean to one name are left out.
    """
    clean = F.forall("columns", lambda c: F.size(c["paths"]) == 1)
    rows = profile(parsed, keys).where(clean).select(*keys, "records", F.explode("columns").alias("c"))
    kind = F.col("c.kinds")[0]
    return rows.groupBy(*keys, "c.column").agg(
        F.sum(F.when(kind != "null", F.col("records")).otherwise(0)).alias("non_null"),
        *[F.max(kind == k).alias(k) for k in KINDS], F.max("c.spelled").alias("spelled"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("c.paths")))).alias("paths"))


def merged_stats(stats: DataFrame, keys: list[str]) -> DataFrame:
    """Statistics of coarser groups from those of their parts."""
    return stats.groupBy(*keys, "column").agg(
        F.sum("non_null").alias("non_null"), *[F.max(k).alias(k) for k in (*KINDS, "spelled")],
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("paths")))).alias("paths"))


def data_type() -> Column:
    """Widened type of a column from its statistics.

    bigint if every non-null value is an integer, double if the numbers include
    a fraction, boolean, array, else string (text, numbers mixed with text, or
    null everywhere).
    """
    number = F.col("int") | F.col("big") | F.col("frac")
    others = lambda *kinds: functools.reduce(lambda a, b: a | b, [F.col(k) for k in kinds])
    return (F.when(number & ~others("bool", "array", "str"), F.when(F.col("frac"), F.lit("double")).otherwise(F.lit("bigint")))
            .when(F.col("bool") & ~number & ~others("array", "str"), F.lit("boolean"))
            .when(F.col("array") & ~number & ~others("bool", "str"), F.lit("array"))
            .otherwise(F.lit("string")))


# --- landing ---------------------------------------------------------------------------

#: Stands before a number that was put in quotes to keep its spelling; private use, so no text holds it.
NUMBER = "\ue000"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def spelled_body(body: Column) -> Column:
    """A JSON text with every number outside strings turned into a marked string of the same characters."""
    return F.regexp_replace(body, rf'\G((?:[^"0-9-]++|{_STRING})*+)(-?[0-9][0-9.eE+-]*)', f'$1"{NUMBER}$2"')


@dataclass(frozen=True)
class LandingColumn:
    """One landed column: its clean name, Spark type and the key paths feeding it.

    ``sometimes_object`` marks a key that is an object in some records (other
    columns come from paths below it); only then must the extraction skip
    records where the value is an object. ``spelled`` marks text with numbers
    that are kept as they were written, from the record's second reading.
    """

    name: str
    spark_type: str
    paths: tuple[tuple[str, ...], ...]
    sometimes_object: bool = False
    spelled: bool = False

    def expr(self, record: str = "record", respelled: str = "respelled") -> Column:
        """Value of this column for a record: the first of its key paths that is present."""
        found = []
        if self.spelled:
            for path in self.paths:
                text = self.value(respelled, path)
                unmark = lambda x: F.regexp_replace(F.regexp_replace(x, f'"{NUMBER}([^"]*)"', "$1"), f"^{NUMBER}", "")
                found.append(F.transform(text, unmark) if self.spark_type.startswith("array") else unmark(text))
        found += [self.value(record, path) for path in self.paths]
        return F.coalesce(*found).alias(self.name)

    def value(self, record: str, path: tuple[str, ...]) -> Column:
        if not self.sometimes_object:
            return F.try_variant_get(F.col(record), json_path(list(path)), self.spark_type)
        raw = F.try_variant_get(F.col(record), json_path(list(path)), "variant")
        # a key that is an object in this record feeds its leaves, not this column
        return F.when(~F.schema_of_variant(raw).startswith("OBJECT<"), F.try_variant_get(raw, "$", self.spark_type))


@dataclass(frozen=True)
class LandingSchema:
    """Columns of a table's records on the days that share them, or on all days if none is named."""

    table: str
    days: tuple[_dt.date, ...]
    columns: tuple[LandingColumn, ...]


def landing_schemas(stats: DataFrame) -> list[LandingSchema]:
    """Landing schemas from :func:`column_stats` grouped by table_name and, if wanted, run_day.

    With run_day each day's types come from its own records alone, else a table's
    from all of them. A column null in every record is dropped. Only schemas reach
    the driver, one per table and variety, with the days that have it.
    """
    if "run_day" not in stats.columns:
        stats = stats.withColumn("run_day", F.lit(None).cast("date"))
    kind = data_type()
    spark_type = (F.when((kind == "bigint") & F.col("big"), "decimal(38,0)").when(kind == "array", "array<string>").otherwise(kind))
    own = F.struct("column", spark_type.alias("type"), "paths", (F.col("spelled") & kind.isin("string", "array")).alias("spelled"),
                   (F.col("non_null") > 0).alias("filled"))
    days = stats.where("table_name is not null").groupBy("table_name", "run_day").agg(F.array_sort(F.collect_list(own)).alias("all"))
    below = lambda p: F.exists(F.flatten("all.paths"), lambda q: (F.size(q) > F.size(p)) & (F.slice(q, 1, F.size(p)) == p))
    columns = F.transform(F.filter("all", lambda c: c["filled"]), lambda c: F.struct(
        c["column"], c["type"], c["paths"], F.exists(c["paths"], below), c["spelled"]))
    days = days.select("table_name", "run_day", columns.alias("columns")).where(F.size("columns") > 0)
    found = []
    for row in days.groupBy("table_name", "columns").agg(F.sort_array(F.collect_list("run_day")).alias("days")).collect():
        columns = [LandingColumn(name, kind, tuple(map(tuple, paths)), *flags) for name, kind, paths, *flags in row["columns"]]
        found.append(LandingSchema(row["table_name"], tuple(row["days"]), tuple(columns)))
    return sorted(found, key=lambda s: (s.table, s.days))


def with_spelling(records: DataFrame, keys: list[str], columns: tuple[LandingColumn, ...]) -> DataFrame:
    """Add ``respelled``: records with numbers in text columns once more, from bodies whose numbers are kept as text.

    Only batches with a number that can be written in several ways are parsed again,
    and only records with such a number are joined with their second reading.
    """
    paths = [json_path(list(path)) for c in columns if c.spelled for path in c.paths]
    kinds = F.concat_ws(" ", *[F.schema_of_variant(F.try_variant_get(F.col("record"), p, "variant")) for p in paths])
    # Most signatures rule such a number out, so few records are looked into.
    odd = F.when(F.col("signature").rlike("DECIMAL|ARRAY|: [,>]"), kinds.rlike("DECIMAL|DOUBLE|FLOAT|ARRAY")).otherwise(False)
    several = records.where(odd)
    bodies = records.where("record_index = 0 and body is not null").join(several.select(*keys).distinct(), keys, "left_semi")
    again = parse_batches(bodies.select(*keys, spelled_body(F.col("body")).alias("body"))).select(
        *keys, "record_index", F.col("record").alias("respelled"))
    plain = records.where(~odd).withColumn("respelled", F.lit(None).cast("variant"))
    return plain.unionByName(several.join(again, [*keys, "record_index"], "left"))

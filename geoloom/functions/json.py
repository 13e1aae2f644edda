"""JSON payloads as Spark variants.

Bodies are parsed with ``try_parse_json`` (strict JSON: single quotes, bare
``NaN``, truncated documents and text after the document are invalid) into
``VARIANT`` values, so parsing and shape checks run in the JVM.

Shapes of a body, first match wins:

``invalid_json``  not strict JSON
``empty``         ``[]``, ``{}``, ``null``, ``""``, ``0`` or ``false``
``scalar``        any other top-level value that is not an array or object
``mixed_array``   an array holding a non-object element
``object``        a non-empty object (one record, even if it wraps an array)
``array``         an array of objects (one record per element)
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SHAPES = ("invalid_json", "empty", "scalar", "mixed_array", "object", "array")


def parse_body(body: Column) -> Column:
    """Strictly parsed body as a variant; SQL null when the text is not one JSON document.

    The parser ignores what follows a document, so the body is parsed as the
    only element of an array and as the only value of an object: text that
    closes one of them early cannot close the other.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"b":'), body, F.lit("}")))
    return F.when(in_object.isNotNull(), F.try_variant_get(in_array, "$[0]", "variant"))


def allow_repeated_keys(spark: SparkSession) -> None:
    """Parse objects with a repeated key, which are valid JSON; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def store_whole_variants(spark: SparkSession) -> None:
    """Write variants to Parquet as they are; records are read whole, and putting them together from columns is slow."""
    spark.conf.set("spark.sql.variant.inferShreddingSchema", "false")


def _is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT<")


def body_shape(v: Column, body: Column | None = None) -> Column:
    """Shape of a parsed body (see module docstring). ``v`` comes from :func:`parse_body`.

    Only the top level is probed: the first non-blank character of the text
    tells array, object, string or other scalar apart (the text is valid JSON
    whenever ``v`` is not null), and array elements are tested for being
    objects by a shallow conversion, so nested content is never walked here.
    """
    if body is None:
        return _body_shape_from_schema(v)
    text = F.regexp_replace(body, r"^[ \t\n\r]+", "")
    first = F.substring(text, 1, 1)
    elements = F.try_variant_get(v, "$", "array<variant>")
    non_object = F.exists(elements, lambda x: F.try_variant_get(x, "$", "struct<>").isNull())
    return (
        F.when(v.isNull(), F.lit("invalid_json"))
        .when(F.is_variant_null(v), F.lit("empty"))
        .when(first == "{", F.when(text.rlike(r"^\{[ \t\n\r]*\}[ \t\n\r]*$"), F.lit("empty"))
              .otherwise(F.lit("object")))
        .when(first == "[", F.when(F.size(elements) == 0, F.lit("empty"))
              .when(non_object, F.lit("mixed_array")).otherwise(F.lit("array")))
        .when(first == '"', F.when(F.try_variant_get(v, "$", "string") == "", F.lit("empty"))
              .otherwise(F.lit("scalar")))
        .when(first == "f", F.lit("empty"))
        .when(first.isin("-", "0", "1", "2", "3", "4", "5", "6", "7", "8", "9")
              & (F.try_variant_get(v, "$", "double") == 0), F.lit("empty"))
        .otherwise(F.lit("scalar"))
    )


def _body_shape_from_schema(v: Column) -> Column:
    t = F.schema_of_variant(v)
    elements = F.try_variant_get(v, "$", "array<variant>")
    numeric = t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    non_object = F.exists(elements, lambda x: ~_is_object(x))
    return (
        F.when(v.isNull(), F.lit("invalid_json"))
        .when(F.is_variant_null(v), F.lit("empty"))
        .when(t == "OBJECT<>", F.lit("empty"))
        .when(t.startswith("OBJECT<"), F.lit("object"))
        .when(t.startswith("ARRAY<"),
              F.when(F.size(elements) == 0, F.lit("empty"))
              .when(non_object, F.lit("mixed_array"))
              .otherwise(F.lit("array")))
        .when((t == "STRING") & (F.try_variant_get(v, "$", "string") == ""), F.lit("empty"))
        .when((t == "BOOLEAN") & ~F.try_variant_get(v, "$", "boolean"), F.lit("empty"))
        .when(numeric & (F.try_variant_get(v, "$", "double") == 0), F.lit("empty"))
        .otherwise(F.lit("scalar"))
    )


def records_array(v: Column, shape: Column) -> Column:
    """Array of record variants for a body: elements of an array, the object itself, or empty."""
    return (
        F.when(shape == "array", F.try_variant_get(v, "$", "array<variant>"))
        .when(shape == "object", F.array(v))
        .otherwise(F.array().cast("array<variant>"))
    )


def top_level_keys(record: Column) -> Column:
    """Map of a record's top-level keys to their variant values (null values kept)."""
    return F.try_variant_get(record, "$", "map<string,variant>")


def integer_field(record: Column, key: str) -> Column:
    """A top-level field as BIGINT when it is a JSON integer that fits, else null."""
    field = F.variant_get(record, json_path([key]), "variant")
    t = F.schema_of_variant(field)
    return F.when(t == "BIGINT", F.try_variant_get(field, "$", "bigint"))


def json_path(parts: list[str]) -> str:
    """A variant path addressing nested keys of any spelling."""
    out = "$"
    for p in parts:
        out += "[" + "'" + p.replace("\\", "\\\\").replace("'", "\\'") + "'" + "]"
    return out

"""Projections over typed DataFrames: flatten nested structs, clean names, stamp dates.

These are pure ``select`` projections: no shuffle, evaluated lazily inside one
whole-stage-codegen span, and pushed down to the scan by column pruning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geoloom.functions.dates import to_run_date
from geoloom.functions.names import cleaned_mapping


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def struct_leaves(schema: StructType, sep: str = "_") -> list[tuple[list[str], str]]:
    """(key path, joined name) for every non-struct field, top-level fields first.

    Top-level non-struct columns come first in schema order, then the leaves of
    each struct column depth-first in schema order.
    """
    top: list[tuple[list[str], str]] = []
    nested: list[tuple[list[str], str]] = []

    def walk(st: StructType, prefix: list[str]) -> None:
        for f in st.fields:
            path = prefix + [f.name]
            if isinstance(f.dataType, StructType):
                walk(f.dataType, path)
            else:
                nested.append((path, sep.join(path)))

    for f in schema.fields:
        if isinstance(f.dataType, StructType):
            walk(f.dataType, [f.name])
        else:
            top.append(([f.name], f.name))
    return top + nested


def flatten(df: DataFrame, sep: str = "_", keep_order: bool = True) -> DataFrame:
    """Expand nested struct columns into ``parent_child`` columns at any depth.

    Arrays stay whole. A null struct gives null in all of its leaves. The row
    count never changes. With ``keep_order`` columns follow the schema
    depth-first (a struct's leaves appear where the struct was); otherwise
    top-level leaves come first.
    """
    if keep_order:
        leaves: list[tuple[list[str], str]] = []

        def walk(st: StructType, prefix: list[str]) -> None:
            for f in st.fields:
                path = prefix + [f.name]
                if isinstance(f.dataType, StructType):
                    walk(f.dataType, path)
                else:
                    leaves.append((path, sep.join(path)))

        walk(df.schema, [])
    else:
        leaves = struct_leaves(df.schema, sep)
    names = [n for _, n in leaves]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"flattened names collide: {dupes}")
    cols = []
    for path, name in leaves:
        c = F.col(_quote(path[0]))
        for p in path[1:]:
            c = c.getField(p)
        cols.append(c.alias(name))
    return df.select(*cols)


def clean_columns(df: DataFrame) -> DataFrame:
    """Rename columns: trimmed, lower case, only letters, digits and '_', first 300 chars.

    Raises :class:`~geoloom.functions.names.NameCollisionError` naming the
    fields when two names clean to one, or a name cleans to nothing, before any
    data is read. Cleaning twice equals cleaning once.
    """
    mapping = cleaned_mapping(df.columns)
    return df.select(*[F.col(_quote(n)).alias(mapping[n]) for n in df.columns])


def stamp_ingestion_date(df: DataFrame, run_date: str | _dt.date) -> DataFrame:
    """Append ``ingestion_date`` (DATE) as the last column.

    The run date must name a real calendar date, and the input must not
    already hold a column named ``ingestion_date`` in any case.
    """
    day = to_run_date(run_date)
    clash = [c for c in df.columns if c.lower() == "ingestion_date"]
    if clash:
        raise ValueError(f"input already has an ingestion_date column: {clash}")
    return df.withColumn("ingestion_date", F.lit(day))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one; nulls equal, text exact.

    Planned as a partial hash aggregate, a hash exchange on all columns and a
    final hash aggregate, so repeated rows are removed map-side before any
    shuffle and no single key concentrates the work.
    """
    return df.distinct()


def check_batch(df: DataFrame, check_rows: bool = True) -> DataFrame:
    """Reject a batch before it is written: no columns, dotted column names, or no rows.

    Raises ``ValueError`` naming the offending columns; returns ``df`` unchanged
    when it passes. The row check runs one small job (``isEmpty``).
    """
    if not df.columns:
        raise ValueError("batch has no columns")
    dotted = [c for c in df.columns if "." in c]
    if dotted:
        raise ValueError(f"column names contain '.': {dotted}")
    if check_rows and df.isEmpty():
        raise ValueError("batch has no rows")
    return df

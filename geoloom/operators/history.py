"""Keyed history operators: winners per key, version sets, day sequences, validity intervals.

All of them are aggregations with map-side partial aggregation, or windows over
data that has already been reduced to one row per (key, day); a key holding a
large share of the rows is therefore combined before it is shuffled, and no
window ever sees more rows for a key than there are calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ascending_nulls_last(cols: list[str]) -> Column:
    """A struct whose natural order sorts rows by ``cols`` ascending, nulls last."""
    parts = []
    for i, c in enumerate(cols):
        parts.append(F.col(_ident(c)).isNull().alias(f"n{i}"))
        parts.append(F.col(_ident(c)).alias(f"v{i}"))
    return F.struct(*parts)


def latest_per_key(df: DataFrame, key: str, order_desc: list[str], tie_cols: list[str]) -> DataFrame:
    """One row per ``key``: greatest ``order_desc`` tuple, then smallest ``tie_cols`` (nulls last).

    A hash aggregation over two columns finds each key's greatest first order
    column, and only rows that reach it go on, so older wide rows are neither
    sorted nor aggregated. Two combining aggregations then settle the ties: the
    first keeps each (key, order tuple)'s first row by ``tie_cols``, the second
    the greatest order tuple per key. Output columns: ``key``, ``order_desc``
    and ``tie_cols`` (without duplicates), in that order.
    """
    top = df.groupBy(F.col(key).alias("_top_key")).agg(F.max(order_desc[0]).alias("_top"))
    df = df.join(top, F.col(key).eqNullSafe(F.col("_top_key"))
                 & F.col(order_desc[0]).eqNullSafe(F.col("_top")), "left_semi")
    tie = [c for c in tie_cols if c != key and c not in order_desc]
    step1 = df.groupBy(key, *order_desc).agg(F.min(ascending_nulls_last(tie)).alias("_tie"))
    best = step1.groupBy(key).agg(
        F.max(F.struct(*[F.col(_ident(c)) for c in order_desc], F.col("_tie"))).alias("_best")
    )
    cols = [F.col(key)]
    cols += [F.col("_best").getField(c).alias(c) for c in order_desc]
    cols += [F.col("_best._tie").getField(f"v{i}").alias(c) for i, c in enumerate(tie)]
    return best.select(*cols)


def version_sets(df: DataFrame, key: str, day: str, value_cols: list[str]) -> DataFrame:
    """(key, day, versions): the sorted set of distinct value tuples of a key on a day.

    Nulls compare equal and text compares exactly. ``collect_set`` combines
    map-side, so repeated deliveries of one version never travel twice.
    """
    tup = F.struct(*[F.col(_ident(c)).alias(c) for c in value_cols])
    return df.groupBy(key, day).agg(F.array_sort(F.collect_set(tup)).alias("versions"))


def day_sequence(days: DataFrame, day: str = "day") -> DataFrame:
    """Present days in order: (day, prev_day, next_day, day_index, is_last).

    ``days`` holds one row per distinct day, so its size is bounded by the
    calendar, never by the data; the global window over it is tiny.
    """
    w = Window.orderBy(day)
    return days.select(
        F.col(day),
        F.lag(day).over(w).alias("prev_day"),
        F.lead(day).over(w).alias("next_day"),
        F.row_number().over(w).alias("day_index"),
    ).withColumn("is_last", F.col("next_day").isNull())


def validity_intervals(sets: DataFrame, key: str, day: str, days: DataFrame) -> DataFrame:
    """Group consecutive present days with equal version sets into intervals.

    ``sets`` has one row per (key, day) with a ``versions`` column; ``days`` is
    :func:`day_sequence` output. A new interval starts when the set differs
    from the previous present day's, or when the key was absent that day.
    Returns (key, valid_from, valid_to, versions, is_current).
    """
    seq = days.select(F.col(day).alias("_d"), "day_index")
    last_index = days.agg(F.max("day_index").alias("_last"))
    # one row per present day: bounded by the calendar, not by the data
    s = sets.join(F.broadcast(seq), sets[day] == seq["_d"]).drop("_d")
    w = Window.partitionBy(key).orderBy("day_index")
    s = s.withColumn(
        "_new",
        (F.lag("day_index").over(w).isNull())
        | (F.lag("day_index").over(w) != F.col("day_index") - 1)
        | (F.lag("versions").over(w) != F.col("versions")),
    ).withColumn("_interval", F.sum(F.col("_new").cast("int")).over(w))
    out = s.groupBy(key, "_interval").agg(
        F.min(day).alias("valid_from"),
        F.max(day).alias("valid_to"),
        F.max("day_index").alias("_to_index"),
        F.first("versions").alias("versions"),
    )
    return (
        out.crossJoin(F.broadcast(last_index))  # one row
        .withColumn("is_current", F.col("_to_index") == F.col("_last"))
        .select(key, "valid_from", "valid_to", "versions", "is_current")
    )


def changes_between_days(sets: DataFrame, key: str, day: str, days: DataFrame) -> DataFrame:
    """Compare each present day's version sets with the previous present day's.

    Returns (day, key, change, prev_day) with change 'added', 'removed' or
    'changed'; unchanged keys and the first day give no row. One shuffle by key
    serves all three: a key's neighbouring rows show whether it was there on the
    day before and stays on the next one.
    """
    seq = days.select(F.col(day).alias("_d"), "prev_day", "next_day")
    # one row per present day: bounded by the calendar, not by the data
    s = sets.join(F.broadcast(seq), sets[day] == seq["_d"]).drop("_d")
    w = Window.partitionBy(key).orderBy(day)
    was_there = F.lag(day).over(w).eqNullSafe(F.col("prev_day"))
    stays = F.lead(day).over(w).eqNullSafe(F.col("next_day"))
    s = s.select(key, day, "prev_day", "next_day", stays.alias("_stays"),
                 F.when(~was_there, F.lit("added"))
                 .when(F.lag("versions").over(w) != F.col("versions"), F.lit("changed")).alias("_change"))

    def event(at: str, change: Column, before: str) -> Column:
        return F.struct(F.col(at).alias("at"), change.alias("change"), F.col(before).alias("before"))

    events = F.array_compact(F.array(
        F.when(F.col("prev_day").isNotNull() & F.col("_change").isNotNull(),
               event(day, F.col("_change"), "prev_day")),
        F.when(F.col("next_day").isNotNull() & ~F.col("_stays"),
               event("next_day", F.lit("removed"), day))))
    return s.select(key, F.explode(events).alias("_e")).select(
        F.col("_e.at").alias(day), key, F.col("_e.change").alias("change"), F.col("_e.before").alias("prev_day"))

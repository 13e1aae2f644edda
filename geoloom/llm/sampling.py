"""Training rows: reproducible folds and samples of a bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """A row's fold, from 0: the CRC-32 of its key as text, modulo ``folds``; 0 for a null key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def bounded_sample(df: DataFrame, max_rows: int, seed: int = 7) -> DataFrame:
    """At most ``max_rows`` rows drawn evenly from all of ``df``, or all rows if there are fewer.

    Rows are drawn one by one, so a key that holds many rows cannot enlarge the sample.
    """
    total = df.count()
    if total <= max_rows:
        return df
    return df.where(F.rand(seed) < 0.9 * max_rows / total).limit(max_rows)

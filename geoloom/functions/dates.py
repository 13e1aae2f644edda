"""Run-date handling.

A run date is written ``YYYY-M-D``: a four-digit year and a one- or two-digit
month and day, separated by ``-``, with no white space, naming a real calendar
date. ``2025-10-5`` and ``2025-10-05`` denote the same day; ``2025-13-45`` is
rejected. All checks are JVM expressions, so they run inside whole-stage
codegen and never leave the executors.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """The date named by integer parts, or null when they name no real date."""
    text = F.concat_ws(
        "-",
        F.lpad(year.cast("string"), 4, "0"),
        F.lpad(month.cast("string"), 2, "0"),
        F.lpad(day.cast("string"), 2, "0"),
    )
    ok = (
        year.isNotNull() & month.isNotNull() & day.isNotNull()
        & (year >= 1) & (year <= 9999)
        & (month >= 1) & (month <= 12) & (day >= 1) & (day <= 31)
    )
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def parse_run_date(col: Column | str) -> Column:
    """DATE named by a run-date string, or null if the spelling is not valid."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(RUN_DATE_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def parse_date_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """DATE named by three directory parts read as integers (``day=5`` equals ``day=05``)."""
    def as_int(c):
        c = F.col(c) if isinstance(c, str) else c
        return F.when(c.rlike(r"\A[0-9]{1,9}\z"), c.try_cast("int"))
    return date_from_parts(as_int(year), as_int(month), as_int(day))


def to_run_date(value: str | _dt.date) -> _dt.date:
    """Validate a run date given on the driver and return it as a ``date``.

    Raises ``ValueError`` for spellings that are not ``YYYY-M-D`` or that name
    no real date.
    """
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    import re

    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", str(value))
    if not m:
        raise ValueError(f"run date {value!r} is not YYYY-MM-DD")
    y, mo, d = (int(g) for g in m.groups())
    try:
        return _dt.date(y, mo, d)
    except ValueError as exc:
        raise ValueError(f"run date {value!r} names no calendar date") from exc


def spellings(day: _dt.date) -> list[str]:
    """Every accepted spelling of ``day`` (padded or not), for filters that reach the scan."""
    months = {f"{day.month:02d}", str(day.month)}
    days = {f"{day.day:02d}", str(day.day)}
    return sorted(f"{day.year:04d}-{m}-{d}" for m in months for d in days)


def day_parts(day: _dt.date) -> tuple[str, str, str]:
    """Zero-padded year, month and day directory values."""
    return f"{day.year:04d}", f"{day.month:02d}", f"{day.day:02d}"

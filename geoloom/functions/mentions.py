"""Parsing free-text place mentions into a name key and a state.

A mention such as ``"  Sta. Lúcia - qa "`` is read as: a trailing state
suffix (`` - XX`` or ``/xx``, two letters, any case) gives the state; a
leading abbreviation is expanded; the rest is reduced to a name key
(:func:`geoloom.functions.names.name_key_text`).
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from geoloom.functions.names import name_key_text

# Leading abbreviations of place names and their expansions.
ABBREVIATIONS = {"sta. ": "santa ", "s. ": "sao ", "n. ": "nova "}

_SUFFIX = (re.compile(r"^(.*) - ([A-Za-z]{2})\s*$", re.S), re.compile(r"^(.*)/([A-Za-z]{2})\s*$", re.S))


def split_mention(text: str | None, hint: str | None) -> tuple[str | None, str | None]:
    """(name key, state) of a mention; the suffix state wins over the hint."""
    if text is None:
        return None, None
    state = None
    body = text
    for pat in _SUFFIX:
        m = pat.match(text)
        if m:
            body, state = m.group(1), m.group(2).upper()
            break
    lowered = body.lstrip().lower()
    for short, full in ABBREVIATIONS.items():
        if lowered.startswith(short):
            body = full + body.lstrip()[len(short):]
            break
    if state is None and hint is not None:
        state = hint.upper()
    return name_key_text(body), state


def letters_key(key: str | None) -> str | None:
    """Order-free key: the sorted characters of a name key without spaces.

    Swapped letters and a space shifted inside a name give the same key.
    """
    if key is None:
        return None
    return "".join(sorted(key.replace(" ", "")))


@F.pandas_udf(StructType([StructField(n, StringType()) for n in ("name_key", "state", "letters")]))
def parse_mention(texts: pd.Series, hints: pd.Series) -> pd.DataFrame:
    """Vectorised :func:`split_mention` plus :func:`letters_key`."""
    parts = [split_mention(t if isinstance(t, str) else None, h if isinstance(h, str) else None)
             for t, h in zip(texts, hints)]
    keys = [p[0] for p in parts]
    return pd.DataFrame({"name_key": keys, "state": [p[1] for p in parts],
                         "letters": [letters_key(k) for k in keys]})


@F.pandas_udf(StringType())
def letters_of(keys: pd.Series) -> pd.Series:
    """Vectorised :func:`letters_key`."""
    return keys.map(letters_key, na_action="ignore")

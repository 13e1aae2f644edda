"""Column-name cleaning and place-name keys.

Cleaning keeps a name usable as a Parquet and SQL identifier: trim, lower
case, delete every character that is not a Unicode letter, a decimal digit or
``_`` (spaces, hyphens and dots are deleted, not replaced; accents stay), and
keep the first 300 characters.
"""

from __future__ import annotations

import unicodedata

import regex
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MAX_NAME_LENGTH = 300
# Characters that survive cleaning: Unicode letters, decimal digits and underscore.
_DROP = regex.compile(r"[^\p{L}\p{Nd}_]")


def clean_name(name: str) -> str:
    """Clean one column name (idempotent)."""
    return _DROP.sub("", name.strip().lower())[:MAX_NAME_LENGTH]


class NameCollisionError(ValueError):
    """Two source names clean to one name, or a name cleans to nothing."""


def cleaned_mapping(names: list[str]) -> dict[str, str]:
    """Map each name to its cleaned form, raising if any two collide or one is empty."""
    out: dict[str, str] = {}
    seen: dict[str, list[str]] = {}
    for n in names:
        c = clean_name(n)
        out[n] = c
        seen.setdefault(c, []).append(n)
    empty = seen.get("", [])
    clashes = {c: ns for c, ns in seen.items() if c and len(ns) > 1}
    if empty or clashes:
        parts = []
        if empty:
            parts.append(f"names that clean to nothing: {empty}")
        for c, ns in sorted(clashes.items()):
            parts.append(f"{ns} all clean to {c!r}")
        raise NameCollisionError("; ".join(parts))
    return out


def base_letters(text: str) -> str:
    """Lower case, each letter reduced to its base letter by decomposing it and dropping the combining marks."""
    plain = "".join(ch for ch in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(ch))
    return unicodedata.normalize("NFC", plain)


def name_key_text(text: str | None) -> str | None:
    """Place-name key: NFC, trimmed, inner white space collapsed, lower case, accents removed.

    Apostrophes are kept.
    """
    return None if text is None else base_letters(" ".join(unicodedata.normalize("NFC", text).split()))


def nfc_text(text: str | None) -> str | None:
    """NFC form with trimmed ends and single inner spaces, case kept."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split())


@F.pandas_udf(StringType())
def name_key(texts):  # pandas Series -> Series, Arrow-batched
    """Vectorised :func:`name_key_text` over a column."""
    return texts.map(name_key_text, na_action="ignore")


@F.pandas_udf(StringType())
def nfc_name(texts):
    """Vectorised :func:`nfc_text` over a column."""
    return texts.map(nfc_text, na_action="ignore")


@F.pandas_udf(StringType())
def nfc_trimmed(texts):
    """NFC form without surrounding white space, inner spaces kept; null if nothing is left."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t).strip() or None, na_action="ignore").astype(object)


@F.pandas_udf(StringType())
def alphabetical(texts):
    """Vectorised :func:`base_letters`: what names are sorted by when case and accents don't count."""
    return texts.map(base_letters, na_action="ignore").astype(object)

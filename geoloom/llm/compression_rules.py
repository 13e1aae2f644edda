"""Quality rules from compression: text that zstandard shrinks too well, or hardly at all, goes.

Repetitive text compresses far better than prose, and random strings far worse.
How well prose compresses depends on its length, so each length band has its
own limits. They are applied to the whole document and to each of its fixed
chunks, so that a long stretch of repetition inside a good document counts too.
Plain counts of words, symbols, repeated lines and repeated phrases go with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.sources.tables import read_table

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Band:
    """Limits of bytes before to bytes after compression, for texts of at least ``min_bytes``.

    ``least`` holds for texts mostly of ASCII, ``least_other`` for other scripts.
    """

    min_bytes: int
    least: float
    least_other: float
    most: float


#: Below 200 bytes a compressed frame says little, so such texts always pass. ``least`` lies between random letters
#: and digits at a band's end and prose at its start: the ratio of both grows with length, so short bands are narrow.
#: Chinese prose shrinks no better than random ASCII letters, hence the lower limits for other scripts.
BANDS = (
    Band(200, 1.14, 0.95, 2.8), Band(300, 1.2, 0.95, 2.8), Band(400, 1.27, 0.95, 2.8), Band(500, 1.32, 0.95, 2.8),
    Band(700, 1.46, 0.95, 2.8), Band(1000, 1.52, 1.15, 3.0), Band(1500, 1.64, 1.15, 3.0), Band(2000, 1.71, 1.15, 3.0),
    Band(4000, 1.75, 1.3, 3.3), Band(16000, 1.8, 1.4, 3.8))
#: Share of bytes outside ASCII from which a text counts as one of another script.
OTHER_SCRIPT = 0.25
_ASCII = bytes(range(128))
#: Bytes of a fixed chunk, and the share of a document's chunks that may lie outside their band.
CHUNK_BYTES = 4096
BAD_CHUNKS = 0.5


def within_band(data: bytes, packed: int, bands: tuple[Band, ...] = BANDS) -> bool:
    """Whether shrinking to ``packed`` bytes is usual for a text of that length and script."""
    band = next((b for b in reversed(bands) if len(data) >= b.min_bytes), None)
    if band is None:
        return True
    other = len(data.translate(None, _ASCII)) >= OTHER_SCRIPT * len(data)
    return (band.least_other if other else band.least) <= len(data) / packed <= band.most


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words that lie in a ``width``-word window occurring at least twice in the text."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    window, base = ids, len(numbers)
    for i in range(1, width):
        if i > 1:
            window = np.unique(window, return_inverse=True)[1]
        window = window[:-1] * base + ids[i:]
    _, number, count = np.unique(window, return_inverse=True, return_counts=True)
    if len(count) == n:
        return 0
    starts = np.flatnonzero(count[number] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int((edges.cumsum() > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines holding a word that are equal to an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def measure(text: str, compressor: zstandard.ZstdCompressor) -> tuple:
    """All counts of one text, its compression ratio, and the share of its chunks outside their band."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    packed = len(compressor.compress(data))
    pieces = range(0, len(data), CHUNK_BYTES) if len(data) > CHUNK_BYTES else ()
    bad = sum(not within_band(part := data[i:i + CHUNK_BYTES], len(compressor.compress(part))) for i in pieces)
    spaces = sum(text.count(c) for c in " \t\n\x0b\x0c\r")
    return (len(words), len(text) - spaces, sum(text.count(c) for c in SYMBOLS), repeated_lines(text),
            repeated_words(words), len(data) / packed, bad / max(len(pieces), 1), within_band(data, packed))


FIELDS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
          "n_repeat_words": "long", "ratio": "double", "bad_chunks": "double", "usual_ratio": "boolean"}


def compression_rules(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts, ``ratio``, ``bad_chunks``, ``base_failed`` and the verdict ``kept`` to every row.

    ``base_failed`` holds for texts under ten words, or with over a fifth of
    their words in repeated phrases. ``kept`` needs a text that passes that,
    compresses as usual for its length, and has at most half of its chunks
    outside their band. A null text counts as an empty one.
    """
    @F.pandas_udf(", ".join(f"{k} {v}" for k, v in FIELDS.items()))
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=3)
        for texts in batches:
            yield pd.DataFrame([measure(t or "", compressor) for t in texts], columns=list(FIELDS))

    new = {*FIELDS, "base_failed", "kept"}
    rows = df.withColumn("__found", measured(F.col(text)))
    rows = rows.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in new], "__found.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & F.col("usual_ratio") & (F.col("bad_chunks") <= BAD_CHUNKS))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return compression_rules(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")

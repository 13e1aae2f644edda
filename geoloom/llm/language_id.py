"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its byte 2-grams and 4-grams, each
hashed to one of a fixed number of buckets; a linear softmax over that average
gives one probability per language. The model is trained here by stochastic
gradient descent on a bounded sample, then calibrated on held-back sample rows:
a temperature makes its probabilities honest, and texts whose best probability
lies below almost every correctly recognised one are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm.sampling import bounded_sample, fold
from geoloom.sources.tables import read_table

UNKNOWN = "und"
#: Bytes are read in windows of this size, so that a long text needs no more memory than a short one.
WINDOW = 1 << 20


def _byte_classes() -> np.ndarray:
    """Lower-cases A-Z and turns every other ASCII byte that is no letter into a space."""
    table = np.full(256, 32, np.uint32)
    table[128:] = np.arange(128, 256)
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    return table


_CLASSES = _byte_classes()


def subword_buckets(text: bytes, bits: int) -> Iterator[np.ndarray]:
    """Bucket numbers of all byte 2-grams and 4-grams of a text, one array per window and size."""
    for at in range(0, max(len(text), 1), WINDOW):
        x = _CLASSES[np.frombuffer(text[at:at + WINDOW + 3], np.uint8)]
        if len(x) < 2:
            return
        pairs = x[:-1] | (x[1:] << np.uint32(8))
        yield (pairs[:WINDOW] * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
        if len(x) >= 4:
            fours = pairs[:-2] | (pairs[2:] << np.uint32(16))
            yield (fours[:WINDOW] * np.uint32(0x85EBCA6B)) >> np.uint32(32 - bits)


def has_letter(text: bytes) -> bool:
    """Whether a UTF-8 text holds a letter of any alphabet."""
    x = np.frombuffer(text, np.uint8)
    if ((x | 32) - np.uint8(97) < 26).any():
        return True
    return bool((x >= 128).any()) and any(c.isalpha() for c in text.decode("utf-8", "replace"))


@dataclass(frozen=True)
class LanguageModel:
    """Scores of each bucket for each language, and the calibration of their average."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    floor: float
    bits: int

    def logits(self, text: bytes) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for buckets in subword_buckets(text, self.bits):
            total += self.scores.take(buckets, axis=0).sum(0, dtype=np.float64)
            n += len(buckets)
        return (total / max(n, 1) + self.bias) / self.temperature

    def predict(self, text: bytes | None) -> tuple[str, float, bool]:
        """Language, its probability, and whether that is high enough to accept it."""
        if text is None or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, False
        p = _softmax(self.logits(text))
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] >= self.floor)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _counted(bits: int):
    @F.arrow_udf("struct<bucket: array<int>, share: array<float>>")
    def count(texts: pa.Array) -> pa.Array:
        buckets, shares = [], []
        for text in texts.cast(pa.binary()).to_pylist():
            counts = np.zeros(1 << bits, np.int64)
            for part in subword_buckets(text or b"", bits):
                counts += np.bincount(part, minlength=1 << bits)
            kept = np.flatnonzero(counts)
            buckets.append(kept.astype(np.int32))
            shares.append((counts[kept] / max(counts.sum(), 1)).astype(np.float32))
        return pa.StructArray.from_arrays(
            [pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
            ["bucket", "share"])
    return count


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", *,
                         max_rows: int = 3000, bits: int = 16, dim: int = 12, epochs: int = 6,
                         rate: float = 0.5, reject_share: float = 0.001, seed: int = 5) -> LanguageModel:
    """Fit on at most ``max_rows`` labelled rows; rows with a null text or language are left out.

    A fifth of the sample is held back for calibration: ``reject_share`` is the
    share of correctly recognised texts that the rejection may cost. Without any
    labelled row, the model knows no language and accepts no text.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text, lang)
    sample = bounded_sample(rows, max_rows).select(F.col(lang).alias("lang"), _counted(bits)(F.col(text)).alias("x")).collect()
    if not sample:
        return LanguageModel((), np.zeros((0, 0)), np.zeros(0), 1.0, 1.0, bits)
    rng = np.random.default_rng(seed)
    languages = tuple(sorted({r["lang"] for r in sample}))
    labels = np.array([languages.index(r["lang"]) for r in sample])
    texts = [(np.asarray(r["x"]["bucket"], np.int64), np.asarray(r["x"]["share"], np.float32)) for r in sample]
    order = rng.permutation(len(texts))
    held = order[: len(order) // 5] if len(order) >= 50 else order
    fitted = order[len(order) // 5:] if len(order) >= 50 else order

    embeddings = rng.normal(0, 1 / dim, (1 << bits, dim)).astype(np.float32)
    out = np.zeros((dim, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for i in rng.permutation(fitted):
            buckets, share = texts[i]
            mean = share @ embeddings[buckets]
            error = _softmax(mean @ out + bias).astype(np.float32)
            error[labels[i]] -= 1
            # An average spreads its gradient thinly over many buckets, so their step is longer.
            embeddings[buckets] -= (50 * step) * share[:, None] * (out @ error)
            out -= step * np.outer(mean, error)
            bias -= np.float32(0.1) * step * error

    table = embeddings @ out
    z = np.array([texts[i][1] @ table[texts[i][0]] + bias for i in held])
    truth = labels[held]
    grid = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(z / t)[np.arange(len(z)), truth] + 1e-12).mean() for t in grid]
    temperature = float(grid[int(np.argmin(loss))])
    p = _softmax(z / temperature)
    right = p.max(1)[p.argmax(1) == truth]
    floor = min(0.5, float(np.quantile(right, reject_share))) if len(right) else 0.0
    return LanguageModel(languages, table, bias, temperature, floor, bits)


def identify_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (its probability) and ``accepted`` to every row.

    Texts that are null or have no letter get ``und``, score 0 and are not accepted.
    """
    @F.arrow_udf("struct<lang_pred: string, score: double, accepted: boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t) for t in texts.cast(pa.binary()).to_pylist()]
        langs, scores, accepted = zip(*found, strict=True) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
            ["lang_pred", "score", "accepted"])

    kept = [c for c in df.columns if c.lower() not in ("lang_pred", "score", "accepted")]
    found = df.withColumn("__found", predict(F.col(text)))
    return found.select(*[F.col(f"`{c}`") for c in kept], "__found.lang_pred", "__found.score", "__found.accepted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two of three folds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = train_language_model(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")

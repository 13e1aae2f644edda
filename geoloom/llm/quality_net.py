"""Text quality with a small byte-level convolutional network.

A document is cut into overlapping chunks that cover all of its bytes. In each
chunk, learned filters slide over byte embeddings and keep their strongest
response; a small dense network turns these and the chunk's length into one logit
per chunk, and the average of the chunks' logits gives the document's probability of good quality.
Everything, including training by gradient descent, is plain numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm.sampling import bounded_sample, fold
from geoloom.sources.tables import read_table

#: A filter sees two neighbouring cells of four bytes and moves by one cell.
CELL = 4
#: Cells in a chunk, and from one chunk's start to the next.
CHUNK, STEP = 256, 192
#: Chunks scored at once, which bounds the memory that a long text takes.
AT_ONCE = 512


def chunks(text: bytes, first: int, count: int) -> np.ndarray:
    """Bytes of ``count`` chunks from chunk ``first`` on, zero-padded: one row per chunk."""
    start = first * STEP * CELL
    size = ((count - 1) * STEP + CHUNK) * CELL
    data = np.frombuffer(text, np.uint8, min(size, len(text) - start), start) if len(text) > start else np.zeros(0, np.uint8)
    padded = np.zeros(size, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK * CELL)[:: STEP * CELL]


def chunk_count(text: bytes) -> int:
    return 1 + max(0, -(-(len(text) - CHUNK * CELL) // (STEP * CELL)))


@dataclass
class QualityNet:
    """Weights: byte embeddings, filters over two cells, and two dense layers over pooled responses."""

    embedding: np.ndarray
    filters: np.ndarray
    shift: np.ndarray
    hidden: np.ndarray
    hidden_shift: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Response of every filter at every place of every chunk: (chunks, places, filters)."""
        cells = self.embedding[rows].reshape(len(rows), CHUNK, -1)
        width = cells.shape[2]
        both = cells @ np.concatenate([self.filters[:width], self.filters[width:]], axis=1)
        n = self.filters.shape[1]
        return both[:, :-1, :n] + both[:, 1:, n:]

    def dense(self, rows: np.ndarray, strongest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features of each chunk (strongest responses and length), hidden layer, and logits."""
        length = np.log1p((rows != 0).sum(1, keepdims=True, dtype=np.float32)) / 7
        features = np.concatenate([np.maximum(strongest + self.shift, 0), length], axis=1)
        hidden = np.maximum(features @ self.hidden + self.hidden_shift, 0)
        return features, hidden, hidden @ self.out + self.bias

    def logits(self, rows: np.ndarray) -> np.ndarray:
        return self.dense(rows, self.responses(rows).max(1))[2]

    def score(self, text: bytes) -> float:
        n, total = chunk_count(text), 0.0
        for first in range(0, n, AT_ONCE):
            total += float(self.logits(chunks(text, first, min(AT_ONCE, n - first))).sum(dtype=np.float64))
        return float(1 / (1 + np.exp(-np.clip(total / n, -40, 40))))

    def gradients(self, rows: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss over documents; ``owner`` is the document of each chunk."""
        r = self.responses(rows)
        best = r.argmax(1)
        features, hidden, logits = self.dense(rows, np.take_along_axis(r, best[:, None], 1)[:, 0])
        size = np.bincount(owner, minlength=len(labels))
        z = np.bincount(owner, logits[:, 0], len(labels)) / size
        error = ((1 / (1 + np.exp(-z)) - labels) / size / len(labels))[owner].astype(np.float32)
        back_hidden = (error[:, None] * self.out[:, 0]) * (hidden > 0)
        back = (back_hidden @ self.hidden[:-1].T) * (features[:, :-1] > 0)
        windows = np.take_along_axis(
            np.lib.stride_tricks.sliding_window_view(rows, 2 * CELL, 1)[:, ::CELL], best[:, :, None], 1)
        seen = self.embedding[windows].reshape(*windows.shape[:2], -1)
        d_embedding = np.zeros_like(self.embedding)
        np.add.at(d_embedding, windows, (back[:, :, None] * self.filters.T).reshape(*windows.shape, -1))
        return [d_embedding, np.einsum("cf,cfw->wf", back, seen), back.sum(0),
                features.T @ back_hidden, back_hidden.sum(0), hidden.T @ error[:, None], error.sum(keepdims=True)]


def train_quality_net(labelled: DataFrame, text: str = "text", label: str = "label", *,
                      max_rows: int = 3000, max_bytes: int = 30_000, filters: int = 32, dim: int = 8,
                      hidden: int = 16, epochs: int = 14, batch: int = 24, rate: float = 0.004, seed: int = 3) -> QualityNet:
    """Fit on at most ``max_rows`` rows with a 0/1 label and a text of at most ``max_bytes`` bytes.

    Both bounds limit what the driver holds; scoring has none. If no row has a
    text and a label, the network gives every text a probability of one half.
    """
    rows = labelled.where(F.col(label).isin(0, 1) & (F.octet_length(text) <= max_bytes))
    sample = bounded_sample(rows.select(F.col(text).cast("binary").alias("text"), F.col(label).alias("label")), max_rows).collect()
    rng = np.random.default_rng(seed)
    normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    labels = np.array([r["label"] for r in sample], np.float32)
    share = np.clip(labels.mean(), 0.01, 0.99) if sample else 0.5
    weights = [normal(256, dim, scale=0.5), normal(2 * CELL * dim, filters, scale=(CELL * dim) ** -0.5),
               np.zeros(filters, np.float32), normal(filters + 1, hidden, scale=filters ** -0.5),
               np.zeros(hidden, np.float32), normal(hidden, 1, scale=hidden ** -0.5 if sample else 0),
               np.array([np.log(share / (1 - share))], np.float32)]
    net = QualityNet(*weights)
    texts = [chunks(bytes(r["text"]), 0, chunk_count(bytes(r["text"]))) for r in sample]
    mean = [np.zeros_like(w) for w in weights]
    square = [np.zeros_like(w) for w in weights]
    steps, step = epochs * -(-len(texts) // batch), 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            owner = np.repeat(np.arange(len(chosen)), [len(texts[i]) for i in chosen])
            step += 1
            for w, g, m, s in zip(weights, net.gradients(np.concatenate([texts[i] for i in chosen]), owner, labels[chosen]), mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= (rate * (1 - step / (steps + 1)) / (1 - 0.9 ** step)) * m / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return net


def score_quality(df: DataFrame, net: QualityNet, text: str = "text", out: str = "score") -> DataFrame:
    """Add the probability of good quality to every row; a null text counts as an empty one."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([net.score(t or b"") for t in texts.cast(pa.binary()).to_pylist()], pa.float64())

    return df.withColumn(out, score(F.col(text)))


def fit_on_labels(documents: DataFrame, labels: DataFrame, max_rows: int = 3000) -> QualityNet:
    """Learn from documents whose ``labels.quality`` is known; labels are sampled before the join."""
    chosen = bounded_sample(labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("label")), max_rows)
    return train_quality_net(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), max_rows=max_rows)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labelled ones."""
    held_out = fold(F.col("doc_id"), 5) == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    net = fit_on_labels(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_quality(docs, net).select(
        "doc_id", "held_out", "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))

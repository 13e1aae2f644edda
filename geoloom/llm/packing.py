"""Packing tokenized documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths). Pieces go, largest first, into the open sequence that
they leave with the smallest weighted residual, or whose residual they match
best, among those that have room in every dimension.

Pieces are packed in shards of a few thousand. Each shard leaves about one
sequence partly filled, so the shards cost little and run independently.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geoloom.llm.sources import kept_in_worker, small_slices, tokenizer_folder
from geoloom.session import new_run_root
from geoloom.sources.tables import read_table

#: A word of Latin-1 letters with full stops or commas after it: it makes two pieces of its own.
PLAIN_WORD = re.compile("([A-Za-zªµºÀ-ÖØ-öø-ÿ]+)([.,]*)").fullmatch
#: Words remembered between batches, which takes about 150 MB.
REMEMBERED = 600_000


def _byte_letters() -> dict[int, int]:
    """Byte-level alphabet: printable Latin-1 stands for itself, other bytes for letters from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 256 + i for i, b in enumerate(hidden)}


class WordIds(dict):
    """Token ids, as little-endian 32-bit bytes, of every word between ASCII white space.

    The tokenizer drops white space and never joins what it parts, so a text's
    ids are those of its words. Each word is tokenized once and remembered.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.letters = _byte_letters()
        self.pieces: dict[str, bytes] = {"": b""}

    def _piece(self, piece: str) -> bytes:
        if (known := self.pieces.get(piece)) is None:
            letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
            known = np.array([t.id for t in self.tokenizer.model.tokenize(letters)], "<u4").tobytes()
            self.pieces[piece] = known
        return known

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if plain := PLAIN_WORD(text):
            ids = self._piece(plain[1].lower()) + self._piece(plain[2])
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
            self.pieces = {"": b""}
        return b"".join(map(self.__getitem__, text.split()))


def cut_documents(df: DataFrame, definition: str, text: str = "text", *, end: int = 0, capacity: int = 2048) -> DataFrame:
    """Replace every row by its pieces of at most ``capacity`` tokens, under a tokenizer definition.

    The id ``end`` closes each document, so a null or empty text is one piece of
    one token. Adds piece, start, length and tokens (little-endian 32-bit ids).
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("array<binary>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = kept_in_worker(f"words {hash(shared.value)}", lambda: WordIds(shared.value))
        last, size = end.to_bytes(4, "little"), 4 * capacity
        for texts in (part for batch in batches for part in small_slices(batch)):
            pieces = []
            for value in texts.cast(pa.binary()).to_pylist():
                ids = words.encode(value or b"") + last
                pieces.append([ids[i:i + size] for i in range(0, len(ids), size)])
            yield pa.array(pieces, pa.list_(pa.binary()))

    new = {"piece", "start", "length", "tokens"}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in new and c != text]
    pieces = df.select(*kept, F.posexplode(cut(F.col(text))).alias("piece", "tokens"))
    return pieces.withColumn("start", F.col("piece").cast("long") * capacity).withColumn(
        "length", (F.octet_length("tokens") / 4).cast("long"))


@dataclass(frozen=True)
class Capacity:
    """What a sequence may hold, and the weight of each dimension in the choice of a sequence."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    #: "norm" picks the smallest residual after placing, "dot" the residual most like the piece.
    choice: str = "norm"


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; a piece that no sequence may hold gets its own."""
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], np.float64)
    weights = np.array(capacity.weights)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.zeros((3, 64))
    numbers = np.zeros(64, np.int64)
    open_ = made = 0
    order = np.argsort(-lengths, kind="stable")
    least = lengths.min(initial=capacity.tokens)
    for i in order:
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        after = left[:, :open_] - need[:, None]
        fits = np.flatnonzero(after.min(0) >= 0) if open_ else ()
        if len(fits):
            if capacity.choice == "dot":
                at = fits[((weights * need / full ** 2) @ left[:, fits]).argmax()]
            else:
                at = fits[(weights @ (after[:, fits] / full[:, None]) ** 2).argmin()]
            bins[i], offsets[i] = numbers[at], capacity.tokens - left[0, at]
            left[:, at] = after[:, at]
        else:
            bins[i], rest, made = made, full - need, made + 1
            if rest[0] < least or rest.min() < 0:
                continue
            if open_ == left.shape[1]:
                left, numbers = np.concatenate([left, np.zeros_like(left)], 1), np.concatenate([numbers, np.zeros_like(numbers)])
            at, open_ = open_, open_ + 1
            left[:, at], numbers[at] = rest, bins[i]
        if left[0, at] < least:
            # No piece to come is small enough, so the last open sequence takes this one's place.
            open_ -= 1
            left[:, at], numbers[at] = left[:, open_], numbers[open_]
    return bins, offsets


def pack(pieces: DataFrame, capacity: Capacity | None = None, *, shard_rows: int = 8000) -> DataFrame:
    """Add sequence_id and offset to every piece, given its ``length`` in tokens.

    ``pieces`` is counted and then read again, so it should be a stored table.
    """
    capacity = capacity or Capacity()
    shards = max(1, -(-pieces.count() // shard_rows))
    kept = pieces.drop("sequence_id", "offset")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)

    def assign(key: tuple, shard: pa.Table) -> pa.Table:
        bins, offsets = best_fit(shard["length"].to_numpy(), capacity)
        ids = pa.array((key[0].as_py() << 32) + bins)
        return shard.drop_columns("__shard").append_column("sequence_id", ids).append_column("offset", pa.array(offsets))

    return kept.withColumn("__shard", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards))).groupBy("__shard").applyInArrow(
        assign, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizers)


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize documents and pack their pieces; the pieces' places and checksums are stored on the way."""
    with open(f"{tokenizer_folder(tokenizers)}/word_bpe_49k.json", encoding="utf-8") as file:
        pieces = cut_documents(docs, file.read())
    stored = f"{new_run_root(docs.sparkSession, 'packing')}/pieces"
    pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens").write.parquet(stored)
    return pack(docs.sparkSession.read.parquet(stored))

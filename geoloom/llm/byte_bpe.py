"""Byte-level BPE encoding and decoding in batches.

A split pattern parts each text into pieces. Pieces that are new to a task are
sorted by length into padded matrices of token ids, one row per piece; in each
round every row merges its leftmost pair of the lowest rank, found through a
hash table of all mergeable pairs, and rows without such a pair leave the
matrix. The ids equal those of the usual one-by-one algorithm.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm.sources import kept_in_worker, small_slices, tokenizer_folder
from geoloom.sources.tables import read_table

#: Contractions, words, numbers and other signs, each with the space before it, and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_RANK = np.int32(2**31 - 1)
#: Longer pieces are merged one by one with a heap, as a row's rounds grow with its length.
LONGEST_ROW = 256
#: Pieces and words, of each, remembered between batches, which takes about 100 MB.
REMEMBERED = 300_000


class PairTable:
    """Hash table from a pair of token ids to the id, or rank, of what they merge to."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {(ranks[t[:i]] << 32) | ranks[t[i:]]: rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        keys = np.fromiter(pairs, np.uint64, len(pairs))
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        self.bits = max(4, int(len(pairs) * 4).bit_length())
        self.keys = np.full(1 << self.bits, 2**64 - 1, np.uint64)
        self.values = np.full(1 << self.bits, NO_RANK, np.int32)
        self.probes, left = 0, np.arange(len(keys))
        while len(left):
            slots = self._slots(keys[left], self.probes)
            free = self.values[slots] == NO_RANK
            slots, taken = slots[free], left[free]
            self.keys[slots], self.values[slots] = keys[taken], values[taken]
            placed = self.keys[self._slots(keys[left], self.probes)] == keys[left]
            left, self.probes = left[~placed], self.probes + 1

    def _slots(self, keys: np.ndarray, probe: int) -> np.ndarray:
        mixed = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(64 - self.bits)).astype(np.int64) + probe) & ((1 << self.bits) - 1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; ``NO_RANK`` where it doesn't merge or an id is negative."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | (right.astype(np.uint64) & np.uint64(0xFFFFFFFF))
        found = np.full(keys.shape, NO_RANK, np.int32)
        for probe in range(self.probes):
            slots = self._slots(keys, probe)
            hit = self.keys[slots] == keys
            found[hit] = self.values[slots[hit]]
        found[(left < 0) | (right < 0)] = NO_RANK
        return found


class Encoder:
    """Token ids of texts under a rank file with one base64 token and its rank per line."""

    def __init__(self, lines: list[bytes], pattern: str = SPLIT):
        self.ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())}
        self.pairs = PairTable(self.ranks)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, as bytes; the pieces should be of similar length."""
        size = np.array([len(p) for p in pieces])
        width = int(size.max())
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < size[:, None], self.bytes[data], -1).astype(np.int32)
        rows, merged = np.arange(len(pieces)), [b""] * len(pieces)
        ranks = self.pairs.ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_RANK)
            done = best == NO_RANK
            if done.any():
                filled = ids[done] >= 0
                flat, ends = ids[done][filled].tobytes(), (4 * filled.sum(1).cumsum()).tolist()
                for row, start, end in zip(rows[done].tolist(), [0, *ends], ends, strict=False):
                    merged[row] = flat[start:end]
            go = ~done
            rows, ids, ranks, at, best = rows[go], ids[go], ranks[go], at[go], best[go]
            if not len(rows):
                break
            # Close the gap that the merged pair leaves, then look up its new neighbours alone.
            every = np.arange(len(rows))
            ids[every, at] = best
            ids = ids[np.arange(ids.shape[1]) != at[:, None] + 1].reshape(len(rows), -1)
            ranks = ranks[np.arange(ranks.shape[1]) != at[:, None]].reshape(len(rows), -1)
            for pair in (at - 1, at):
                ok = (pair >= 0) & (pair < ranks.shape[1])
                row, pair = every[ok], pair[ok]
                ranks[row, pair] = self.pairs.ranks(ids[row, pair], ids[row, pair + 1])
        return merged

    def merge_long(self, piece: bytes) -> np.ndarray:
        """Ids of one long piece: pairs wait in a heap by rank and place."""
        parts: list[bytes | None] = [piece[i:i + 1] for i in range(len(piece))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting: list[tuple[int, int, bytes]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (rank := self.ranks.get(both := parts[i] + parts[after[i]])) is not None:
                heapq.heappush(waiting, (rank, i, both))

        for i in range(len(parts)):
            offer(i)
        while waiting:
            _, i, both = heapq.heappop(waiting)
            if parts[i] is None or after[i] >= len(parts) or parts[i] + parts[after[i]] != both:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = both, None, after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return np.array([self.ranks[p] for p in parts if p is not None], np.int32)

    def learn(self, pieces: set[str]) -> None:
        """Remember the ids of new pieces, merging those of similar length together."""
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode("utf-8", "surrogatepass")
            if (whole := self.ranks.get(data)) is not None:
                self.known[piece] = whole.to_bytes(4, "little")
            elif len(data) > LONGEST_ROW:
                self.known[piece] = self.merge_long(data).tobytes()
            else:
                by_length.setdefault((len(data) + 3) // 4 if len(data) < 32 else 8 + len(data) // 32, []).append((piece, data))
        for group in by_length.values():
            for at in range(0, len(group), 16384):
                part = group[at:at + 16384]
                self.known.update(zip((p for p, _ in part), self.merge_rows([data for _, data in part]), strict=True))

    def recall(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.known.__getitem__, pieces))

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text; none for a null one.

        A space between two other signs always begins a piece, so the words between such
        spaces are split and remembered on their own. Only texts in which a space touches
        other white space are split as a whole.
        """
        for memory in (self.known, self.words):
            if len(memory) > REMEMBERED:
                memory.clear()
        texts = [text or "" for text in texts]
        words = [text.split(" ") for text in texts]
        new = {w: self.split(" " + w) for w in set().union(*words).difference(self.words) if w and w == w.strip()}
        first = [self.split(own.pop(0)) for own in words]
        self.learn(set().union(*new.values(), *first).difference(self.known))
        self.words.update((w, self.recall(pieces)) for w, pieces in new.items())
        for text, start, own in zip(texts, first, words, strict=True):
            found = list(map(self.words.get, own))
            if None in found or text[:1].isspace() or text.partition(" ")[0][-1:].isspace():
                pieces = self.split(text)
                self.learn(set(pieces).difference(self.known))
                found, start = [], pieces
            yield np.frombuffer(self.recall(start) + b"".join(found), np.int32)


def encode_texts(df: DataFrame, lines: list[bytes], text: str = "text", out: str = "ids") -> DataFrame:
    """Add the token ids of every text under the ranks in ``lines``; a null text has none."""
    shared = df.sparkSession.sparkContext.broadcast(lines)
    key = f"byte_bpe {hashlib.sha1(b' '.join(lines)).hexdigest()}"

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept_in_worker(key, lambda: Encoder(shared.value))
        for texts in (part for batch in batches for part in small_slices(batch)):
            ids = list(encoder.encode(texts.to_pylist()))
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))

    return df.withColumn(out, encode(F.col(text)))


def decode_ids(df: DataFrame, lines: list[bytes], ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids of every row stand for; null ids give no bytes."""
    shared = df.sparkSession.sparkContext.broadcast(lines)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = {int(r): base64.b64decode(t) for t, r in (line.split() for line in shared.value if line.strip())}
        for rows in (part for batch in batches for part in small_slices(batch)):
            # A null row spans no values, so it decodes to no bytes.
            values, ends = rows.values, rows.offsets.to_pylist()
            yield pa.array([b"".join(map(token.__getitem__, values[a:b].to_numpy(zero_copy_only=False).tolist()))
                            for a, b in zip(ends, ends[1:], strict=False)], pa.binary())

    return df.withColumn(out, decode(F.col(ids)))


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of the token ids of every document, and the digest of what they decode to."""
    with open(f"{tokenizer_folder(tokenizers)}/byte_bpe_multi_50k.tiktoken", "rb") as file:
        lines = file.read().splitlines()
    encoded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), lines).drop("text")
    return decode_ids(encoded, lines).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

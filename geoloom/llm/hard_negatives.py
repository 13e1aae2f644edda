"""Hard negatives for contrastive training, scored several at a time in one product.

The components of several candidates are shifted to be at least zero and placed
in separate fields of one wide integer. Multiplying it by an anchor's component
multiplies all of them, and the sum over the components holds every candidate's
inner product in its own field, wide enough that none runs into the next. The
shifts are then taken back out, so scores are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoloom.llm.ball_tree import usable

#: Whole numbers up to this many bits are exact in a double, whose products are the fastest.
DOUBLE_BITS = 53
#: Candidates per integer when their fields don't fit into doubles and Python's unbounded integers take over.
LONG_FIELDS = 16
#: Anchors scored at once against a block of candidates.
ANCHORS_AT_ONCE = 64


def whole_numbers(vectors: pa.ChunkedArray) -> np.ndarray:
    """Each vector's components as floor(256 * x), one row per vector."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(256 * flat).reshape(len(vectors), -1)


class PackedRows:
    """Vectors of whole numbers, packed for inner products with anchors of a known range."""

    def __init__(self, rows: np.ndarray, anchors: np.ndarray):
        self.count, size = rows.shape
        self.low, self.anchor_low = int(rows.min()), int(anchors.min())
        highest = (int(rows.max()) - self.low) * (int(anchors.max()) - self.anchor_low) * size
        self.bits = max(1, highest.bit_length())
        self.doubles = 2 * self.bits <= DOUBLE_BITS
        self.fields = DOUBLE_BITS // self.bits if self.doubles else LONG_FIELDS
        shifted = self.shifted(rows, self.low)
        # A candidate's score is its field plus what the two shifts took away.
        self.base = self.anchor_low * shifted.sum(1) + size * self.low * self.anchor_low
        fill = np.zeros((-self.count % self.fields, size), shifted.dtype)
        groups = np.concatenate([shifted, fill]).reshape(-1, self.fields, size)
        self.packed = sum(groups[:, f] * (1 << self.bits * f) for f in range(self.fields)).T

    def shifted(self, rows: np.ndarray, low: int) -> np.ndarray:
        return rows - low if self.doubles else np.vectorize(int, otypes=[object])(rows) - low

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner product of every anchor (down) with every vector (across)."""
        anchors = self.shifted(anchors, self.anchor_low)
        products = anchors @ self.packed
        if self.doubles:
            products = products.astype(np.int64)
        fields = np.stack([products >> self.bits * f & (1 << self.bits) - 1 for f in range(self.fields)], -1)
        fields = fields.reshape(len(anchors), -1)[:, :self.count]
        return (fields + self.base + self.low * anchors.sum(1)[:, None]).astype(np.int64)


def first(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first; of equal ones the first come first."""
    if len(scores) > k:
        own = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return own[np.argsort(-scores[own], kind="stable")[:k]]
    return np.argsort(-scores, kind="stable")


def compared(rows: DataFrame, anchors: DataFrame, keys: tuple[str, ...], choose, schema: str, shards: int, blocks: int) -> DataFrame:
    """Rows that ``choose`` returns for every block of anchors with every shard of rows that agree in ``keys``."""
    number = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    rows = rows.withColumn("shard", part("row", shards)).withColumn("block", number(blocks))
    anchors = anchors.withColumn("block", part("vec_id", blocks)).withColumn("shard", number(shards))
    keys = ("dim", "shard", "block", *keys)

    def pick(key: tuple, shard: pa.Table, block: pa.Table) -> pa.Table:
        found = [[] for _ in schema.split(",")]
        if len(shard) and len(block):
            _, own = np.unique(shard["row"].to_numpy(), return_index=True)
            shard = shard.take(own).sort_by("vec_id")
            vectors, asked = whole_numbers(shard["embedding"]), whole_numbers(block["embedding"])
            packed, ids = PackedRows(vectors, asked), shard["vec_id"].to_numpy()
            labels = pa.chunked_array([*shard["label"].chunks, *block["label"].chunks]).combine_chunks().dictionary_encode()
            labels = labels.indices.to_numpy()
            for at in range(0, len(block), ANCHORS_AT_ONCE):
                anchors_now = block.slice(at, ANCHORS_AT_ONCE).drop_columns("embedding").to_pylist()
                for i, (anchor, scores) in enumerate(zip(anchors_now, packed.scores(asked[at:at + ANCHORS_AT_ONCE]), strict=True)):
                    same = labels[:len(shard)] == labels[len(shard) + at + i]
                    for row in choose(anchor, ids, scores, same):
                        for column, values in zip(found, row, strict=True):
                            column.append(values)
        columns = [pa.array(np.concatenate([np.zeros(0, np.int64), *values])) for values in found]
        return pa.table(columns, [field.split()[0] for field in schema.split(",")])

    return rows.groupBy(*keys).cogroup(anchors.groupBy(*keys)).applyInArrow(pick, schema)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        least: int = 30, most: int = 90, *, block_numbers: int = 1 << 21) -> DataFrame:
    """For every anchor and each of its nearest rows of the same label, rows of other labels that score almost as high.

    Both tables have ``vec_id``, ``embedding`` and ``label``. Components count as
    floor(256 * x), so scores (inner products) are whole numbers; one beyond 64 bits
    raises an error. An anchor's positives are the ``positives`` other rows of its
    label with the highest scores. Negatives have another label and a score of
    ``least`` to ``most`` percent of the positive's; the ``negatives`` highest count.
    Ties go to the smaller vec_id.

    Rows without an id or a label, and vectors that are null, empty or hold a null or
    non-finite component, take no part; vectors of another length are never compared;
    a row that repeats another one counts once, and so does an anchor's id. Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; an anchor without positives or negatives has no rows.

    Rows and anchors are compared in blocks of about ``block_numbers`` components.
    """
    clean = lambda df: df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), "embedding", "label")
    vectors = clean(vectors).select("*", F.size("embedding").alias("dim"), F.xxhash64("vec_id", "embedding", "label").alias("row"))
    anchors = clean(anchors).groupBy("vec_id").agg(F.min(F.struct("embedding", "label")).alias("own")).select(
        "vec_id", "own.*", F.size("own.embedding").alias("dim"))

    def nearest(anchor: dict, ids: np.ndarray, scores: np.ndarray, same: np.ndarray):
        own = np.flatnonzero(ids != anchor["vec_id"])
        own = own[first(scores[own], positives)]
        yield np.full(len(own), anchor["vec_id"]), ids[own], scores[own]

    def hardest(anchor: dict, ids: np.ndarray, scores: np.ndarray, same: np.ndarray):
        for positive in anchor["positives"]:
            score = positive["score"]
            low, high = -(-least * score // 100), most * score // 100
            own = np.flatnonzero((scores >= low) & (scores <= high) & ~same)
            own = own[first(scores[own], negatives)]
            yield (*(np.full(len(own), x) for x in (anchor["vec_id"], positive["positive_id"], score)), ids[own], scores[own])

    parts = [max(1, -(-(df.agg(F.sum("dim")).first()[0] or 0) // block_numbers)) for df in (vectors, anchors)]
    near = compared(vectors, anchors, ("label",), nearest, "anchor_id long, positive_id long, score long", *parts)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    near = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    taught = anchors.join(near, anchors["vec_id"] == near["anchor_id"]).drop("anchor_id")
    hard = compared(vectors, taught, (), hardest,
                    "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", *parts)
    best = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    return hard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

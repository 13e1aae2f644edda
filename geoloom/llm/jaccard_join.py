"""Similarity join on word n-grams by chosen paths.

Every text is the set of its five-word shingles, and a min-hash sketch of that
set stands in for it during the search. All texts start in one bucket, which is
split again and again: a text joins one child bucket for each of a few tokens
sampled from its sketch, and since the sampling is shared, similar texts sample
the same tokens. Small buckets are compared by brute force. Several runs with
other samples make up for pairs that a run parts; texts whose buckets had to be
split more often get more runs, since each split can part a pair.

The search only has to bring similar texts into one candidate group. Every pair
within a group is then compared exactly, on the whole sets, and counted once.
Texts with equal sets are one item throughout, so exact copies cost nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.operators.graph import connected_components
from geoloom.session import new_run_root
from geoloom.sources.tables import read_table

WORDS = 5
SKETCH = 64
#: Buckets up to this size are compared by brute force; larger ones are split.
LEAF = 128
#: A bucket that keeps this share of its parent twice is one of mutual near copies, which no split parts.
DENSE = 0.5
#: Texts of a candidate group that are compared with as many others in one step.
BLOCK = 512

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_RNG = np.random.default_rng(11)
_PLACES = _RNG.integers(0, 2**63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_HASHES = _RNG.integers(0, 2**63, (SKETCH, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles.

    Words are runs of letters and digits with A-Z in lower case. A shorter text
    has one shingle, of all its words, or of its bytes if it has no word.
    """
    words = text.translate(_LOWER).split()
    if len(words) < WORDS:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words) or b"\0" + text)], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = len(hashes) - WORDS + 1
    total = np.zeros(n, np.uint64)
    for i in range(WORDS):
        total += hashes[i:i + n] * _PLACES[i]
    return np.unique(_mix(total))


def sketch(found: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``SKETCH`` hash functions, cut to 32 bits."""
    least = np.full(SKETCH, 2**64 - 1, np.uint64)
    for at in range(0, len(found), 8192):
        least = np.minimum(least, (found[at:at + 8192] * _HASHES).min(1))
    return (_mix(least) >> np.uint64(33)).astype(np.int32)


def _described(texts: pa.Array) -> pa.Array:
    """Key and sketch of each text's shingle set."""
    keys, sketches = [], []
    for text in texts.cast(pa.binary()).to_pylist():
        found = shingles(text or b"")
        keys.append(xxhash.xxh128_digest(found.tobytes()))
        sketches.append(sketch(found))
    flat = np.concatenate([*sketches, np.zeros(0, np.int32)])
    return pa.StructArray.from_arrays(
        [pa.array(keys, pa.binary()),
         pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * SKETCH), pa.array(flat))],
        ["set_key", "sketch"])


def _shingled(texts: pa.Array) -> pa.Array:
    """Shingle set of each text."""
    sets = [shingles(t or b"").view(np.int64) for t in texts.cast(pa.binary()).to_pylist()]
    ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*sets, np.zeros(0, np.int64)])))


def _child_buckets(threshold: float):
    """Children of the buckets in ``paths`` that a text joins: one per sampled token, 1 / threshold on average."""
    most = np.uint64(min(1.0, 1 / (threshold * SKETCH)) * (2**64 - 2048))
    places = np.arange(1, SKETCH + 1, dtype=np.uint64) << np.uint64(32)

    @F.arrow_udf("array<long>")
    def children(sketches: pa.Array, paths: pa.Array) -> pa.Array:
        tokens = sketches.flatten().to_numpy().reshape(-1, SKETCH).astype(np.uint64) + places
        own, ends = paths.flatten().to_numpy().view(np.uint64), np.diff(paths.offsets.to_numpy())
        row = np.repeat(np.arange(len(tokens)), ends)
        found, counts = [], np.zeros(len(tokens), np.int64)
        for at in range(0, len(row), 4096):
            mixed = _mix(_mix(tokens[row[at:at + 4096]]) + own[at:at + 4096, None])
            chosen = _mix(mixed + np.uint64(1)) < most
            found.append(mixed[chosen].view(np.int64))
            counts += np.bincount(row[at:at + 4096], chosen.sum(1), len(tokens)).astype(np.int64)
        offsets = np.concatenate([[0], counts.cumsum()]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*found, np.zeros(0, np.int64)])))
    return children


def _joined(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its connected group."""
    label = np.arange(len(linked))
    while True:
        new = np.minimum(label, np.where(linked, label, len(linked)).min(1, initial=len(linked)))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _runs_of(key: np.ndarray) -> Iterator[slice]:
    """Slices of equal neighbouring values."""
    edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]])) if len(key) else []
    for a, b in zip(edges, edges[1:], strict=False):
        yield slice(int(a), int(b))


def _near_in_leaves(least: float):
    def near(table: pa.Table) -> pa.Table:
        table = table.sort_by("path").combine_chunks()
        paths, items = table["path"].to_numpy(), table["item"].to_numpy()
        sketches = table["sketch"].combine_chunks().flatten().to_numpy().reshape(-1, SKETCH)
        found, groups = [], []
        for own in _runs_of(paths):
            s = sketches[own]
            linked = (s[:, None] == s[None]).mean(2) >= least
            label = _joined(linked)
            many = np.bincount(label, minlength=len(s))[label] > 1
            found += items[own][many].tolist()
            groups += [f"{paths[own.start]}:{x}" for x in label[many]]
        return pa.table({"item": pa.array(found, pa.int64()), "group": pa.array(groups, pa.string())})
    return near


def _least_alike(threshold: float) -> float:
    """Sketches scatter around the true similarity; three deviations below it lose almost no pair."""
    return threshold - 3 * math.sqrt(threshold * (1 - threshold) / SKETCH)


def runs_needed(depth: int, threshold: float, recall: float) -> int:
    """Runs after which a pair at the threshold has shared a bucket ``depth`` splits down with probability ``recall``.

    This is the mean over the number of tokens that the sketches of such a pair have in common.
    """
    common = np.arange(math.ceil(_least_alike(threshold) * SKETCH), SKETCH + 1)
    weight = np.array([math.comb(SKETCH, int(n)) * threshold**n * (1 - threshold)**(SKETCH - n) for n in common])
    found = np.ones(len(common))
    for _ in range(depth):
        found = 1 - (1 - found * min(1.0, 1 / (threshold * SKETCH)))**common
    runs = 1
    while np.average((1 - found)**runs, weights=weight) > 1 - recall:
        runs += 1
    return runs


def candidate_groups(sketches: DataFrame, root: str, threshold: float, recall: float) -> DataFrame:
    """Groups of items that may be similar: (item, component), from (item, sketch).

    The first runs take all items and suffice for buckets two splits down. Items
    that got further join more runs together, as many as the greatest depth needs.
    """
    memberships, deepest = _search(sketches, range(runs := runs_needed(2, threshold, recall)), f"{root}/first", threshold)
    if deepest:
        depth = max(deepest)
        further = sketches.join(reduce(DataFrame.unionByName, deepest.values()).distinct(), "item", "left_semi")
        while (needed := runs_needed(depth, threshold, recall)) > runs:
            found, deeper = _search(further, range(runs, needed), f"{root}/from{runs}", threshold)
            memberships += found
            runs, depth = needed, max(depth, *deeper, 0)
    return connected_components(reduce(DataFrame.unionByName, memberships))


def _search(sketches: DataFrame, runs: range, root: str, threshold: float) -> tuple[list[DataFrame], dict[int, DataFrame]]:
    """Memberships (item, group) that some runs find, and by depth the items that got more than two splits down."""
    spark = sketches.sparkSession
    children = _child_buckets(threshold)
    near = _near_in_leaves(_least_alike(threshold))
    frontier = sketches.withColumn("paths", F.array(*[F.lit(r).cast("long") for r in runs])).withColumn(
        "parent", F.lit(None).cast("long"))
    memberships, deep, level = [], {}, 0
    while True:
        stored = f"{root}/level{level}"
        frontier.select("item", "parent", F.explode(children("sketch", "paths")).alias("path")).write.parquet(f"{stored}/buckets")
        buckets = spark.read.parquet(f"{stored}/buckets")
        sizes = buckets.groupBy("path").agg(F.count("*").alias("size"), F.max("parent").alias("whole")).where("size > 1")
        buckets.select("item", "path").join(sizes, "path").write.parquet(f"{stored}/shared")
        shared = spark.read.parquet(f"{stored}/shared")
        small = shared.where(F.col("size") <= LEAF)
        cells = max(1, small.count() // 4000)
        memberships.append(small.select("item", "path").join(sketches, "item").groupBy(F.pmod("path", F.lit(cells))).applyInArrow(
            near, "item long, group string"))
        dense = (F.col("size") > LEAF) & F.coalesce(F.col("size") > DENSE * F.col("whole"), F.lit(False))
        memberships.append(shared.where(dense).select("item", F.col("path").cast("string").alias("group")))
        large = shared.where((F.col("size") > LEAF) & ~dense)
        if large.isEmpty():
            return memberships, deep
        frontier = large.select("item", F.array("path").alias("paths"), F.col("size").alias("parent")).join(sketches, "item")
        level += 1
        if level > 1:
            deep[level + 1] = large.select("item")


def _compare(threshold: float):
    """Exact comparison of the blocks of candidate groups that lie in one cell."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("first", "ascending"), ("second", "ascending"), ("item", "ascending")])
        column = lambda name: table[name].to_numpy()
        items, copies, block, first, second = map(column, ("item", "copies", "block", "first", "second"))
        sets = table["shingles"].combine_chunks()
        flat, ends = sets.values.to_numpy(), sets.offsets.to_numpy()
        size = np.diff(ends)
        groups = np.empty(len(items), np.int64)
        links = np.zeros(len(items), np.int64)
        for part in _runs_of(column("component")):
            for run in _runs_of(first[part] * (1 << 31) + second[part]):
                own = slice(part.start + run.start, part.start + run.stop)
                m, n = own.stop - own.start, size[own]
                _, number, count = np.unique(flat[ends[own.start]:ends[own.stop]], return_inverse=True, return_counts=True)
                row = np.repeat(np.arange(m), n)
                shared = count[number] > 1
                row, number = row[shared], (np.cumsum(count > 1) - 1)[number[shared]]
                common = np.zeros((m, m), np.float32)
                for at in range(0, int(number.max(initial=-1)) + 1, 4096):
                    inside = (number >= at) & (number < at + 4096)
                    has = np.zeros((m, min(4096, int(number.max()) + 1 - at)), np.float32)
                    has[row[inside], number[inside] - at] = 1
                    common += has @ has.T
                linked = common >= (threshold - 1e-9) * (n[:, None] + n[None] - common)
                np.fill_diagonal(linked, False)
                if first[own.start] != second[own.start]:
                    linked &= block[own][:, None] != block[own][None]
                links[own] = linked @ copies[own]
                groups[own] = items[own][_joined(linked)]
        return pa.table({"item": items, "links": links, "together": groups,
                         "split": pa.array(column("blocks") > 1)})
    return compare


def similar_groups(df: DataFrame, key: str = "doc_id", text: str = "text", *, threshold: float = 0.8,
                   recall: float = 0.99) -> DataFrame:
    """One row per input row: ``key``, text_hash, class_id, n_links and ``first``.

    Two rows are linked if their shingle sets have a Jaccard similarity of at
    least ``threshold``; null and empty texts are copies of each other.
    ``class_id`` is the smallest key of all rows connected by links, ``n_links``
    the number of other rows linked to this one, and ``first`` marks exactly one
    row of each class. Rows may repeat, and keys may be null.
    """
    spark = df.sparkSession
    root = new_run_root(spark, "similar")
    value = F.coalesce(F.col(text), F.lit(""))
    describe = F.arrow_udf(_described, "struct<set_key: binary, sketch: array<int>>")
    described = df.select(F.col(key).alias("key"), F.xxhash64(value).alias("text_hash"), describe(value).alias("d"))
    described.select(F.monotonically_increasing_id().alias("row"), "key", "text_hash", "d.*").write.parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")

    rows.groupBy("set_key").agg(
        F.min("row").alias("item"), F.count("*").alias("copies"), F.min("key").alias("least_key"),
        F.min_by(F.struct("key", "text_hash", "sketch"), "row").alias("own")).select(
        "set_key", "item", "copies", "least_key", "own.*").write.parquet(f"{root}/items")
    items = spark.read.parquet(f"{root}/items")

    groups = candidate_groups(items.select("item", "sketch"), f"{root}/search", threshold, recall)
    sizes = groups.groupBy("component").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("long")
    chosen = groups.join(sizes, "component").join(items.select("item", "copies", "key", "text_hash"), "item").select(
        "item", "copies", "key", "text_hash", "component", blocks.alias("blocks")).checkpoint()
    cells = max(1, chosen.count() // 1000)

    # Only texts with a possible partner are shingled again; a repeated row finds its item twice.
    texts = df.select(F.col(key).alias("key"), value.alias("text")).withColumn("text_hash", F.xxhash64("text"))
    wanted = texts.join(chosen.withColumnRenamed("key", "own_key"), "text_hash").where(
        F.col("key").eqNullSafe(F.col("own_key"))).dropDuplicates(["item"])
    block = F.pmod(F.xxhash64("item"), F.col("blocks"))
    spread = wanted.select("item", "copies", "component", "blocks", block.alias("block"), F.arrow_udf(_shingled, "array<long>")("text").alias("shingles"))
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).withColumn(
        "first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")).drop("other")
    cell = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(cells))).otherwise(
        F.xxhash64("component", "first", "second"))
    spread.groupBy(cell.alias("cell")).applyInArrow(
        _compare(threshold), "item long, links long, together long, split boolean").write.parquet(f"{root}/links")
    links = spark.read.parquet(f"{root}/links")

    # Groups compared in one block are settled; the blocks of larger ones are connected here.
    split = links.where("split").select("item", F.col("together").cast("string").alias("group"))
    own = split.select("item", F.col("item").cast("string").alias("group"))
    settled = links.where("not split").select("item", F.col("together").alias("class"))
    classes = settled.unionByName(connected_components(split.unionByName(own)).withColumnRenamed("component", "class"))
    counted = links.groupBy("item").agg(F.sum("links").alias("links")).join(classes, "item")
    found = items.select("set_key", "item", "copies", "least_key").join(counted, "item", "left").withColumn(
        "class", F.coalesce("class", "item"))
    class_ids = found.groupBy("class").agg(F.min("least_key").alias("class_id"), F.min("item").alias("first_row"))
    found = found.join(class_ids, "class").select(
        "set_key", "class_id", "first_row", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("row", "key", "text_hash", "set_key").join(found, "set_key").select(
        F.col("key").alias(key), "text_hash", "class_id", "n_links", (F.col("row") == F.col("first_row")).alias("first"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document, and how many documents it is linked to."""
    return similar_groups(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")


def drop_similar(df: DataFrame, key: str = "doc_id", text: str = "text", **options: float) -> DataFrame:
    """Keep one row of each class of similar texts; all columns stay as they are."""
    stored = f"{new_run_root(df.sparkSession, 'distinct')}/classes"
    similar_groups(df, key, text, **options).groupBy(F.col(key).alias("own_key"), F.col("text_hash").alias("own_hash")).agg(
        F.max("first").alias("first"), F.count("*").alias("rows")).where("first").drop("first").write.parquet(stored)
    chosen = df.sparkSession.read.parquet(stored)
    # Whole rows travel as one column, so their names cannot clash with those used here.
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.col(key).alias("key"),
                     F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("hash"))
    same = F.col("key").eqNullSafe(F.col("own_key")) & (F.col("hash") == F.col("own_hash"))
    found = rows.join(chosen.where("rows = 1"), same).select("row")
    if not (repeated := chosen.where("rows > 1")).isEmpty():
        # The same row several times: any one of them stays.
        found = found.unionByName(rows.join(repeated, same).dropDuplicates(["own_key", "own_hash"]).select("row"))
    return found.select("row.*")

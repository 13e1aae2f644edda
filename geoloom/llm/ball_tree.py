"""Exact top-k search by inner product: branch and bound over one ball tree per shard.

Vectors that lie near each other share a cell, whose ball (a centre and a radius)
bounds the score of all of them. A query first searches the cell with the highest
bound, then the next few, then all others, and takes its kth score so far along:
cells that cannot beat it are never visited. A cell is searched in shards of a
bounded size. Each builds its ball tree and walks it for a block of queries at
once, always entering the child with the higher bound first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoloom.llm.sampling import bounded_sample
from geoloom.session import new_run_root
from geoloom.sources.tables import read_table

LOWEST = np.iinfo(np.int64).min // 2
#: Vectors compared with all centres at once.
SLICE = 256
#: How many cells a query has searched after each step but the last.
STEPS = (1, 8)


def highest_scores(products: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """The highest whole score in a ball: the product with its centre plus the query's norm times the radius."""
    return np.floor(products + reach + 1e-9 * (np.abs(products) + reach) + 1e-6)


@dataclass
class Node:
    """A ball around vectors ``first`` to ``last`` of the tree's order."""

    center: np.ndarray
    radius: float
    first: int
    last: int
    least_id: int
    children: tuple[Node, ...] = ()


class BallTree:
    """Integer vectors under a tree of balls, for searches by inner product."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = 128):
        self.order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.leaf = ids, vectors, leaf
        self.root = self._node(0, len(ids))
        self.ids, self.vectors = ids[self.order], vectors[self.order]

    def _node(self, first: int, last: int) -> Node:
        own = self.order[first:last]
        points = self.vectors[own]
        center = points.mean(0)
        node = Node(center, float(np.sqrt(((points - center) ** 2).sum(1).max())), first, last, int(self.ids[own].min()))
        if last - first > self.leaf:
            # Halves along the widest coordinate; equal vectors stay in the order of their ids.
            self.order[first:last] = own[np.argsort(points[:, points.var(0).argmax()], kind="stable")]
            middle = (first + last) // 2
            node.children = (self._node(first, middle), self._node(middle, last))
        return node


class Search:
    """The best ``k`` vectors of each query so far: higher scores first, then smaller ids."""

    def __init__(self, tree: BallTree, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int):
        self.tree, self.query_ids, self.queries, self.k = tree, query_ids, queries, k
        self.norms = np.sqrt((queries ** 2).sum(1))
        self.scores = np.full((len(queries), k), LOWEST)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.floors = floors
        self.visit(tree.root, np.arange(len(queries)))

    def bounds(self, node: Node, active: np.ndarray) -> np.ndarray:
        """The highest integer score that a vector in the ball can have."""
        return highest_scores(self.queries[active] @ node.center, self.norms[active] * node.radius)

    def hopeful(self, node: Node, active: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Queries for which the ball may hold a better vector than their kth."""
        worst = self.scores[active, -1]
        better = (bounds > worst) | (bounds == worst) & (node.least_id < self.ids[active, -1])
        return better & (bounds >= self.floors[active])

    def visit(self, node: Node, active: np.ndarray) -> None:
        if not node.children:
            self.compare(node, active)
            return
        left, right = node.children
        to_left, to_right = self.bounds(left, active), self.bounds(right, active)
        for chosen, steps in ((to_left >= to_right, ((left, to_left), (right, to_right))),
                              (to_left < to_right, ((right, to_right), (left, to_left)))):
            for child, bounds in steps:
                own = active[chosen]
                hopeful = own[self.hopeful(child, own, bounds[chosen])]
                if len(hopeful):
                    self.visit(child, hopeful)

    def compare(self, node: Node, active: np.ndarray) -> None:
        ids = self.tree.ids[node.first:node.last]
        scores = np.rint(self.queries[active] @ self.tree.vectors[node.first:node.last].T).astype(np.int64)
        scores[ids == self.query_ids[active][:, None]] = LOWEST
        least = np.maximum(self.scores[active, -1], LOWEST + 1)
        if scores.shape[1] > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero(scores >= least[:, None])
        old = np.repeat(np.arange(len(active)), self.k)
        rows = np.concatenate([old, row])
        all_scores = np.concatenate([self.scores[active].ravel(), scores[row, column]])
        all_ids = np.concatenate([self.ids[active].ravel(), ids[column]])
        order = np.lexsort((all_ids, -all_scores, rows))
        rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        best = order[rank < self.k]
        self.scores[active] = all_scores[best].reshape(-1, self.k)
        self.ids[active] = all_ids[best].reshape(-1, self.k)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors as whole numbers: 256 times each component, rounded down."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(256 * flat).reshape(len(column), -1)


def _by_length(embeddings: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of the vectors of each length: the length, their places and their matrix."""
    lengths = pc.list_value_length(embeddings).to_numpy(zero_copy_only=False)
    for dim in np.unique(lengths):
        places = np.flatnonzero(lengths == dim)
        for at in range(0, len(places), SLICE):
            own = places[at:at + SLICE]
            yield int(dim), own, _matrix(embeddings.take(pa.array(own)))


def _nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((centers ** 2).sum(1) / 2 - points @ centers.T).argmin(1)


def centers_of(points: np.ndarray, count: int, steps: int = 4) -> np.ndarray:
    """At most ``count`` centres of a sample, by a few steps of k-means."""
    centers = np.random.default_rng(5).permutation(np.unique(points, axis=0))[:count]
    for _ in range(steps):
        own = np.concatenate([_nearest(points[at:at + SLICE], centers) for at in range(0, len(points), SLICE)])
        sizes, sums = np.bincount(own, minlength=len(centers)), np.zeros_like(centers)
        np.add.at(sums, own, points)
        centers = sums[sizes > 0] / sizes[sizes > 0, None]
    return centers


def _placed(centers: dict[int, np.ndarray]):
    @F.arrow_udf("struct<cell: int, distance: double>")
    def placed(embeddings: pa.Array) -> pa.Array:
        """Each vector's nearest centre and its distance; lengths outside the sample have one cell around zero."""
        cells, distances = np.zeros(len(embeddings), np.int32), np.zeros(len(embeddings))
        for dim, own, points in _by_length(embeddings):
            known = centers.get(dim, np.zeros((1, dim)))
            cells[own] = _nearest(points, known)
            distances[own] = np.sqrt(((points - known[cells[own]]) ** 2).sum(1))
        return pa.StructArray.from_arrays([pa.array(cells), pa.array(distances)], ["cell", "distance"])
    return placed


def _hopeful_cells(balls: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]], first: int, last: int | None):
    @F.arrow_udf("array<int>")
    def hopeful(embeddings: pa.Array, floors: pa.Array) -> pa.Array:
        """Of a query's cells ``first`` to ``last`` by their bounds, those that may hold a score of its floor or more."""
        floors, found = floors.to_numpy(zero_copy_only=False), [[] for _ in range(len(embeddings))]
        for dim, own, queries in _by_length(embeddings):
            if dim in balls:
                numbers, centers, radii = balls[dim]
                bounds = highest_scores(queries @ centers.T, np.sqrt((queries ** 2).sum(1))[:, None] * radii)
                order = np.argsort(-bounds, axis=1, kind="stable")[:, first:last]
                kept = np.take_along_axis(bounds, order, 1) >= floors[own][:, None]
                for i, cells, hope in zip(own, order, kept, strict=True):
                    found[i] = numbers[cells[hope]]
        return pa.array(found, pa.list_(pa.int32()))
    return hopeful


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them present and finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, *, shard_rows: int = 16384, block_rows: int = 4096,
          sample_rows: int = 8192, most_cells: int = 4096) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both tables have ``vec_id`` and ``embedding``; components count as
    floor(256 * x), so scores are whole numbers, exact below 2**53. Ties go to
    the smaller id. Rows with the query's own vec_id are no candidates. Vectors
    that are null or hold a null or non-finite component take no part, vectors
    of another length are never compared, and a repeated query counts once.
    Returns query_id, rank, vec_id and score; fewer than ``k`` rows if there are
    fewer candidates.

    There is one cell for every ``shard_rows`` vectors, up to ``most_cells``;
    their centres come from at most ``sample_rows`` vectors and only steer the
    search, never its result.
    """
    spark, root = vectors.sparkSession, new_run_root(vectors.sparkSession, "search")
    clean = lambda df: df.select(F.col("vec_id").cast("long"), "embedding", F.size("embedding").alias("dim")).where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    vectors = clean(vectors)
    sample, count = bounded_sample(vectors, sample_rows).toArrow(), min(most_cells, -(-vectors.count() // shard_rows))
    centers = {}
    for dim in {*sample["dim"].to_pylist()}:
        same = sample.filter(pc.equal(sample["dim"], dim))
        centers[dim] = centers_of(_matrix(same["embedding"]), -(-count * len(same) // len(sample)))

    # Rows are dealt by their place in the table, as one id or vector may hold many of them.
    vectors.select("*", _placed(centers)("embedding").alias("at"), F.xxhash64(F.monotonically_increasing_id()).alias("row")).select(
        "vec_id", "embedding", "dim", "row", "at.*").write.parquet(f"{root}/vectors")
    vectors = spark.read.parquet(f"{root}/vectors")
    clean(queries).dropDuplicates(["vec_id", "embedding"]).select(
        F.col("vec_id").alias("query_id"), F.xxhash64("embedding").alias("query"), "embedding", "dim").write.parquet(f"{root}/queries")
    queries = spark.read.parquet(f"{root}/queries")
    # one row per cell: bounded by most_cells and the lengths that vectors have
    cells = vectors.groupBy("dim", "cell").agg(F.max("distance").alias("radius"), F.count("*").alias("rows")).toArrow()
    parts = spark.createDataFrame(cells).select("dim", "cell", F.ceil(F.col("rows") / shard_rows).alias("parts"))
    balls = {}
    for dim in {*cells["dim"].to_pylist()}:
        own = cells.filter(pc.equal(cells["dim"], dim))
        numbers = own["cell"].to_numpy()
        balls[dim] = numbers, centers.get(dim, np.zeros((1, dim)))[numbers], own["radius"].to_numpy()

    def search(key: tuple, shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "query", "vec_id", "score")})
        tree = BallTree(shard["vec_id"].to_numpy(), _matrix(shard["embedding"]))
        found = Search(tree, block["query_id"].to_numpy(), _matrix(block["embedding"]), block["floor"].to_numpy(), k)
        row, place = np.nonzero(found.scores > LOWEST)
        return pa.table({"query_id": block["query_id"].to_numpy()[row], "query": block["query"].to_numpy()[row],
                         "vec_id": found.ids[row, place], "score": found.scores[row, place]})

    key, best = ("dim", "cell", "part", "block"), Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    number = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    ranked = spark.createDataFrame([], "query_id long, query long, vec_id long, score long, rank int")
    most = max((len(numbers) for numbers, *_ in balls.values()), default=0)
    ends = [*[end for end in STEPS if end < most], None]
    for step, (first, last) in enumerate(zip([0, *ends], ends, strict=False)):
        floors = ranked.where(F.col("rank") == k).select("query_id", "query", F.col("score").alias("floor"))
        asked = queries.join(floors, ["query_id", "query"], "left").withColumn("floor", F.coalesce("floor", F.lit(LOWEST)))
        asked.withColumn("cells", _hopeful_cells(balls, first, last)("embedding", "floor")).where(F.size("cells") > 0).write.parquet(
            f"{root}/asked{step}")
        asked = spark.read.parquet(f"{root}/asked{step}").withColumn("cell", F.explode("cells")).drop("cells")
        blocks = asked.groupBy("dim", "cell").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
        plan = F.broadcast(parts.join(blocks, ["dim", "cell"]))  # one row per cell
        shards = vectors.join(plan, ["dim", "cell"]).withColumn("part", F.pmod("row", "parts")).withColumn("block", number("blocks"))
        asked = asked.join(plan, ["dim", "cell"]).withColumn("block", F.pmod(F.xxhash64("query_id", "query"), "blocks")).withColumn(
            "part", number("parts"))
        found = shards.select(*key, "vec_id", "embedding").groupBy(*key).cogroup(
            asked.select(*key, "query_id", "query", "embedding", "floor").groupBy(*key)).applyInArrow(
            search, "query_id long, query long, vec_id long, score long")
        ranked.drop("rank").unionByName(found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).write.parquet(
            f"{root}/best{step}")
        ranked = spark.read.parquet(f"{root}/best{step}")
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, among all vectors, of every vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))

"""Graph operators on edge DataFrames: connected components and transitive closure.

Both iterate joins and aggregations until a fixed point. Each round's result
is checkpointed to the shared checkpoint folder, which cuts the lineage so a
lost executor recomputes one round, not the whole history, and keeps plans
small. Hot hubs are handled by combining ``min`` aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items up to which the optimizer may send all labels to every task; more would not fit beside other work.
MOST_BROADCAST = 200_000


def connected_components(memberships: DataFrame) -> DataFrame:
    """Components of a bipartite graph of items and groups.

    ``memberships`` has columns ``item`` (bigint) and ``group`` (string): an
    item linked to a group. Two items sharing a group are connected,
    transitively. Returns (item, component) where component is the smallest
    item id of the component. Items with no group form their own component.

    In each round every group takes the smallest label of its items and offers
    it to them and to the items that their old labels name; then each item takes
    its label's own label. Labels thus travel twice as far each round, so even a
    long chain needs few. Aggregations combine before the shuffle, and no pairs
    of items are ever emitted. Many items are joined by sorting: the size that the
    optimizer assumes for checkpointed rows is that of the compressed files they
    came from, and by it would broadcast millions of labels.
    """
    m = memberships.select(F.col("item").cast("long"), F.col("group")).distinct().checkpoint()
    labels = m.select("item").distinct().withColumn("label", F.col("item")).checkpoint()
    large = labels.count() > MOST_BROADCAST
    side = lambda df: df.hint("merge") if large else df
    changed = True
    while changed:
        known = m.join(side(labels), "item")
        smallest = known.groupBy("group").agg(F.min("label").alias("new"))
        offers = known.join(side(smallest), "group").where(F.col("new") < F.col("label")).select(
            F.explode(F.array("item", "label")).alias("item"), "new")
        best = offers.groupBy("item").agg(F.min("new").alias("new"))
        nearest = labels.join(side(best), "item", "left").select(
            "item", F.col("label").alias("old"), F.least("label", "new").alias("label")).checkpoint()
        further = nearest.select(F.col("item").alias("label"), F.col("label").alias("next"))
        labels = nearest.join(side(further), "label").select("item", "old", F.col("next").alias("label")).checkpoint()
        changed = not labels.where("label <> old").isEmpty()
        labels = labels.drop("old")
    return labels.withColumnRenamed("label", "component")


def transitive_closure(links: DataFrame) -> DataFrame:
    """All (node, ancestor, depth) pairs reachable over ``links`` (node -> parent).

    ``links`` has struct-free columns ``node`` and ``parent`` (any comparable
    type). ``depth`` is the fewest links needed. Semi-naive evaluation: each
    round extends only the pairs found in the previous round, and stops when a
    round finds no new pair. A node on a cycle is its own ancestor, with the
    cycle length as depth.
    """
    e = links.select("node", "parent").distinct().checkpoint()
    known = e.select("node", F.col("parent").alias("ancestor"), F.lit(1).alias("depth")).checkpoint()
    frontier = known
    while not frontier.isEmpty():
        hop = e.select(F.col("node").alias("_via"), F.col("parent").alias("_up"))
        step = (frontier.join(hop, F.col("ancestor") == F.col("_via"))
                .select("node", F.col("_up").alias("ancestor"), (F.col("depth") + 1).alias("depth")))
        step = step.groupBy("node", "ancestor").agg(F.min("depth").alias("depth"))
        new = step.join(known, ["node", "ancestor"], "left_anti").checkpoint()
        known = known.unionByName(new).checkpoint()
        frontier = new
    return known

"""Cut a corpus into shards of near equal bytes with a k-d tree over its metadata.

Every node of the tree is cut at the weighted median of its widest dimension
(source, language or text length), until each leaf holds the bytes of one
shard. The medians come from distributed histograms: one over the dimension's
values, one over hashed ids inside the value where the median lies. A hot
value is so cut between its documents, and a task only ever sums counts.
When the number of shards isn't a power of two, the cut leaves each side the
bytes of its own shards.

Null texts weigh only the fixed bytes of a row; null sources and languages
have a place of their own. Rows that repeat an id stay together unless they
are many. An empty table gives no shards. All columns of the documents stay;
columns named like the results are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_BYTES = 16
DIMENSIONS = ("at_source", "at_lang", "at_length")
#: Dimension values and hashed ids are 16-bit numbers.
STEPS = 1 << 16


@dataclass
class Node:
    """Shards ``first`` to below ``last``; after its cut, rows before (value, order) go to the left."""

    first: int
    last: int
    dimension: str = ""
    value: int = 0
    order: int = 0
    left: Node | None = None
    right: Node | None = None

    @property
    def middle(self) -> int:
        return (self.first + self.last) // 2


def with_coordinates(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Add the size in bytes and each document's place in the dimensions."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    place = lambda c: F.when(F.col(c).isNull(), 0).otherwise(1 + F.pmod(F.crc32(F.col(c).cast("string")), F.lit(STEPS - 1))).cast("int")
    return docs.withColumn("size", size).withColumns(
        {
            "at_source": place("source"),
            "at_lang": place("lang"),
            "at_length": F.least(F.log2(F.col("size")) * 2048, F.lit(STEPS - 1)).cast("int"),
            "at_order": F.pmod(F.xxhash64(F.lit(7), F.col(id_column)), F.lit(STEPS)).cast("int"),
        }
    )


def shard_of(node: Node) -> Column:
    """The first shard of the leaf that a row falls into."""
    if node.left is None or node.right is None:
        return F.lit(node.first)
    value = F.col(node.dimension)
    before = (value < node.value) | ((value == node.value) & (F.col("at_order") < node.order))
    return F.when(before, shard_of(node.left)).otherwise(shard_of(node.right))


def _cut_points(rows: DataFrame, key: str, goal: Column) -> dict[int, tuple[int, int]]:
    """For each node, the value of ``key`` in which its running bytes reach the goal, and the bytes before it."""
    order = Window.partitionBy("node").orderBy(key)
    sums = rows.groupBy("node", key).agg(F.sum("size").alias("size"))
    running = sums.withColumn("upto", F.sum("size").over(order)).withColumn("goal", goal)
    found = running.where("upto >= goal").groupBy("node").agg(F.min(F.struct(key, F.col("upto") - F.col("size"), "goal", "size")).alias("at"))
    return {r["node"]: tuple(r["at"]) for r in found.collect()}


def _by_node(values: dict[int, object], node: Column) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), node)


def build_tree(items: DataFrame, shards: int) -> Node:
    """The tree whose leaves are ``shards`` shards. ``items`` is read a few times per level; pass a stored table without texts."""
    root = Node(0, shards)
    level = [root]
    spans = items.agg(*[(F.max(d) - F.min(d) + 1).alias(d) for d in DIMENSIONS]).first()
    while level := [n for n in level if n.last - n.first > 1]:
        by_id = {n.first: n for n in level}
        placed = items.withColumn("node", shard_of(root)).where(F.col("node").isin(list(by_id)))
        widths = placed.groupBy("node").agg(F.sum("size").alias("size"), *[(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]).collect()
        if not widths:
            break
        goals = {}
        for w in widths:
            node = by_id[w["node"]]
            node.dimension = max(DIMENSIONS, key=lambda d: w[d] / spans[d])
            goals[node.first] = w["size"] * (node.middle - node.first) // (node.last - node.first)
        value = _by_node({k: by_id[k].dimension for k in goals}, F.col("node"))
        chosen = F.coalesce(*[F.when(value == d, F.col(d)) for d in DIMENSIONS])
        placed = placed.select("node", "size", "at_order", chosen.alias("value"))
        at = _cut_points(placed, "value", _by_node(goals, F.col("node")))
        inside = placed.where(F.col("value") == _by_node({k: v[0] for k, v in at.items()}, F.col("node")))
        orders = _cut_points(inside, "at_order", _by_node({k: goals[k] - v[1] for k, v in at.items()}, F.col("node")))
        for k, (value_at, *_) in at.items():
            node = by_id[k]
            order, before, goal, size = orders[k]
            nearer = order + 1 if before + size - goal < goal - before else order
            node.value, node.order = value_at, nearer
        for node in level:
            node.left, node.right = Node(node.first, node.middle), Node(node.middle, node.last)
        level = [side for node in level for side in (node.left, node.right)]
    return root


def shards_for(items: DataFrame, target_bytes: int) -> int:
    """How many shards of the target bytes hold the corpus."""
    return max(1, -(-(items.agg(F.sum("size")).first()[0] or 0) // target_bytes))


def assign(items: DataFrame, tree: Node, tie_columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Give each row its shard and a slot, without gaps from 0.

    Slots are numbered inside slices of a shard, after the rows of the slices
    before them, so no task has to order a whole shard.
    """
    sliced = items.withColumn("shard", shard_of(tree)).withColumn("_slice", F.shiftright("at_order", 8))
    counts = sliced.groupBy("shard", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("_slice")) - F.col("_n")
    counts = counts.select(F.col("shard").alias("_shard"), F.col("_slice").alias("_of"), before.alias("_before"))
    order = Window.partitionBy("shard", "_slice").orderBy("at_order", *tie_columns)
    return (
        sliced.withColumn("_row", F.row_number().over(order))
        .join(counts, (F.col("shard") == F.col("_shard")) & (F.col("_slice") == F.col("_of")))
        .withColumn("slot", (F.col("_before") + F.col("_row") - 1).cast("long"))
        .drop("_slice", "_row", "_shard", "_of", "_before", "at_order", *DIMENSIONS)
    )

"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

Each row is a leaf. The leaves of a group stand in order, every two neighbours
become the digest of both, and so on until one digest is left, the group's
subroot; a last leaf without a neighbour is hashed alone. The subroots, in the
order of their groups, become the root in the same way.

The levels are built in blocks of 2 ** ``STEP`` neighbours and stored as one
row per node, with a link to the node ``STEP`` levels above it and the siblings
on the way there. To check claimed rows, a recursive query climbs from each of
them along these links, appends the siblings and folds them into the claimed
digest. The claim holds if the climb ends in the root. As a link covers many
levels, the query has few rounds: four for a billion rows of one group.

Null values have a digest of their own, and the null group comes first. Rows
that repeat an id are leaves of their own, in the order of their digests. Texts
of any length are hashed as a whole. An empty dataset has no root, and its
proofs are an empty table. Other columns don't matter.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize

#: Levels that one link covers. A block of 1,024 nodes is put together in one task.
STEP = 10
#: The number of the tree over the subroots. The groups' trees have numbers from 0.
TOP = -1


def digest(data: str) -> str:
    """SQL for the SHA-256 of binary digests, read as lower-case hexadecimal text."""
    return f"unhex(sha2(lower(hex({data})), 256))"


def row_digest(*values: Column) -> Column:
    """The SHA-256 of a row's values: ``-`` for null, else the length in bytes, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


#: All levels of a block: lists of digests, each half as long as the one before.
LEVELS = f"""aggregate(
    slice(sequence(1, {STEP}), 1, steps),
    array(transform(nodes, x -> x.hash)),
    (built, _) -> concat(built, array(transform(
        sequence(0, size(element_at(built, -1)) - 1, 2),
        k -> {digest("concat(element_at(built, -1)[k], coalesce(get(element_at(built, -1), k + 1), X''))")}))))"""

#: Each node of a block with its siblings below the block's top. A missing sibling is empty.
LINKS = f"""
SELECT tree, depth, steps, block, posexplode(transform(array({LEVELS}), built -> transform(nodes, (x, place) -> named_struct(
    'node', x,
    'siblings', transform(slice(sequence(0, {STEP - 1}), 1, steps), k -> coalesce(get(built[k], shiftright(place, k) ^ 1), X'')),
    'up_hash', element_at(built, -1)[0])))[0]) AS (place, linked)
FROM {{blocks}}"""

#: A digest after all siblings of a link. The bits of its place say on which side each sibling stands.
FOLD = f"""aggregate(siblings, named_struct('hash', hash, 'pos', pos), (own, other) -> named_struct(
    'hash', {digest("IF(own.pos % 2 = 1, concat(other, own.hash), concat(own.hash, other))")},
    'pos', shiftright(own.pos, 1)), own -> own.hash)"""

#: The first link is part of the leaf's row, so that the rounds join only the few nodes above the blocks.
CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT leaf, up_tree, up_level, up_pos, {FOLD} AS folded, aggregate(siblings, X'', (a, b) -> concat(a, b)) AS proof FROM {{claims}}
    UNION ALL
    SELECT leaf, up_tree, up_level, up_pos, {FOLD}, concat(proof, aggregate(siblings, X'', (a, b) -> concat(a, b)))
    FROM (
        SELECT c.leaf, n.up_tree, n.up_level, n.up_pos, c.folded AS hash, n.pos, n.siblings, c.proof
        FROM climb c JOIN {{nodes}} n ON c.up_tree = n.tree AND c.up_level = n.level AND c.up_pos = n.pos
    )
)
SELECT leaf.*, folded, proof FROM climb WHERE up_tree IS NULL LIMIT ALL"""


@dataclass
class Manifest:
    """Stored tables with the links of leaves and of the nodes above them, and the subroot of each group."""

    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: bytes | None


def _numbered(spark: SparkSession, leaves: DataFrame) -> DataFrame:
    """Add ``pos``, the place of each leaf in its tree from 0, without sorting a whole tree in one task."""
    order = ["id", "hash", "claimed"]
    sliced = materialize(spark, leaves.repartitionByRange("tree", *order).withColumn("slice", F.spark_partition_id()), "slices")
    counts = sliced.groupBy("tree", "slice").agg(F.count(F.lit(1)).alias("n"))
    before = counts.select("tree", "slice", (F.sum("n").over(Window.partitionBy("tree").orderBy("slice")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("tree", "slice").orderBy(*order)) - 1
    return sliced.withColumn("place", place).join(before, ["tree", "slice"]).withColumn("pos", F.col("place") + F.col("before")).drop("slice", "place", "before")


def _linked(spark: SparkSession, nodes: DataFrame, level: int) -> DataFrame:
    """Link the nodes of one level to the nodes ``STEP`` levels above, or to the tops of their trees."""
    own = [c for c in nodes.columns if c not in ("tree", "depth")]
    blocks = nodes.groupBy("tree", "depth", F.shiftright("pos", STEP).alias("block")).agg(F.array_sort(F.collect_list(F.struct("pos", *[c for c in own if c != "pos"]))).alias("nodes"))
    blocks = blocks.withColumn("steps", F.least(F.col("depth") - level, F.lit(STEP)).cast("int"))
    ends = F.col("steps") == F.col("depth") - level
    above = F.when(ends & (F.col("tree") == TOP), None)
    links = spark.sql(LINKS, blocks=blocks).select(
        "tree",
        F.lit(level).alias("level"),
        "depth",
        "linked.node.*",
        "linked.siblings",
        "linked.up_hash",
        above.when(ends, TOP).otherwise(F.col("tree")).alias("up_tree"),
        above.when(ends, 0).otherwise(level + STEP).alias("up_level"),
        above.when(ends, F.col("tree").cast("long")).otherwise(F.col("block")).alias("up_pos"),
    )
    return materialize(spark, links, "links")


def _tops(links: DataFrame) -> DataFrame:
    """The node to which each block's first node is linked."""
    return links.where(F.col("pos") % (1 << STEP) == 0)


def build(spark: SparkSession, rows: DataFrame) -> Manifest:
    """The manifest of rows with ``grp``, ``id``, the digest ``hash`` and ``claimed``, a digest to be checked against it."""
    rows = materialize(spark, rows.select("grp", "id", "hash", "claimed"), "leaves")
    depth = F.when(F.col("n") < 2, 0).otherwise(F.length(F.bin(F.col("n") - 1)))
    groups = rows.groupBy("grp").agg(F.count(F.lit(1)).alias("n"))
    groups = materialize(spark, groups.select("grp", (F.row_number().over(Window.orderBy("grp")) - 1).alias("tree"), depth.alias("depth")), "groups")
    n_groups, deepest = groups.agg(F.count(F.lit(1)), F.max("depth")).first()
    named = groups.withColumnRenamed("grp", "of")
    leaves = _numbered(spark, rows.join(named, F.col("grp").eqNullSafe(F.col("of"))).drop("grp", "of"))

    levels = [_linked(spark, leaves, 0)]
    for level in range(STEP, deepest or 0, STEP):
        onward = _tops(levels[-1]).where(f"up_tree != {TOP}")
        levels.append(_linked(spark, onward.select("tree", "depth", F.col("up_pos").alias("pos"), F.col("up_hash").alias("hash")), level))
    subroots = reduce(DataFrame.unionAll, [_tops(x).where(f"up_tree = {TOP}").select("tree", F.col("up_hash").alias("subroot")) for x in levels])
    subroots = materialize(spark, subroots, "subroots")

    above = [x.drop("id", "claimed") for x in levels[1:]]
    depth_above = max(n_groups - 1, 0).bit_length()
    nodes = subroots.select(F.lit(TOP).alias("tree"), F.lit(depth_above).alias("depth"), F.col("tree").cast("long").alias("pos"), F.col("subroot").alias("hash"))
    for level in range(0, max(depth_above, 1), STEP):
        above.append(_linked(spark, nodes, level))
        nodes = _tops(above[-1]).select("tree", "depth", F.col("up_pos").alias("pos"), F.col("up_hash").alias("hash"))
    root = above[-1].select("up_hash").first()
    return Manifest(levels[0], reduce(DataFrame.unionAll, above), subroots.join(groups, "tree").select("grp", "tree", "subroot"), root and bytes(root[0]))


def prove(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """For each leaf its digest, subroot, proof (the siblings up to the root, one after another) and what its claimed digest folds into."""
    claims = manifest.leaves.select(F.struct("tree", "id", F.col("hash")).alias("leaf"), F.col("claimed").alias("hash"), "pos", "siblings", "up_tree", "up_level", "up_pos")
    return (
        spark.sql(CLIMB, claims=claims, nodes=manifest.nodes)
        .join(manifest.subroots, "tree")
        .select("grp", "id", "hash", "subroot", "proof", "folded", F.col("folded").eqNullSafe(F.lit(manifest.root)).alias("verified"))
    )

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import manifest as M


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str], proofs: list[list[str]], under: list[list[int]]) -> str:
    """The digest over all nodes; each leaf under a node gets that node's sibling as it is passed."""
    while len(nodes) > 1:
        pairs = [range(k, min(k + 2, len(nodes))) for k in range(0, len(nodes), 2)]
        for pair in pairs:
            for a, b in ((pair[0], pair[-1]), (pair[-1], pair[0])) if len(pair) == 2 else ():
                for leaf in under[a]:
                    proofs[leaf].append(nodes[b])
        nodes = [sha(*(nodes[k] for k in pair)) for pair in pairs]
        under = [[leaf for k in pair for leaf in under[k]] for pair in pairs]
    return nodes[0]


def brute_force(rows: list[tuple]) -> tuple[str, list[tuple]]:
    """Rows of group, id and digest, with the root and each row's subroot and proof."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2]))
    proofs: list[list[str]] = [[] for _ in rows]
    subroots, under = [], []
    for _, members in groupby(range(len(rows)), key=lambda k: rows[k][0]):
        under.append(list(members))
        subroots.append(climb([rows[k][2] for k in under[-1]], proofs, [[k] for k in under[-1]]))
    of = {leaf: s for s, leaves in zip(subroots, under) for leaf in leaves}
    root = climb(subroots, proofs, under)
    return root, [(*r, of[k], "".join(proofs[k])) for k, r in enumerate(rows)]


def check(spark, rows):
    """``rows``: group, id and whether the claimed digest is another one."""
    docs = spark.createDataFrame(rows, "grp string, id long, changed boolean").repartition(3)
    hashed = docs.withColumn("hash", M.row_digest(F.col("grp"), F.col("id"))).withColumn("claimed", F.when(F.col("changed"), F.unhex(F.sha2(F.lit("changed"), 256))).otherwise(F.col("hash")))
    manifest = M.build(spark, hashed)
    got = M.prove(spark, manifest).select("grp", "id", F.lower(F.hex("hash")), F.lower(F.hex("subroot")), F.lower(F.hex("proof")), "folded", "verified").collect()
    root, want = brute_force([(g, i, sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (g, i)))) for g, i, _ in rows])
    key = lambda r: tuple((v is not None, v) for v in r)
    assert manifest.root.hex() == root
    assert sorted((tuple(r)[:5] for r in got), key=key) == sorted(want, key=key)
    changed = {(g, i) for g, i, c in rows if c}
    assert all(r["verified"] == ((r["grp"], r["id"]) not in changed) == (bytes(r["folded"]).hex() == root) for r in got)


@pytest.mark.parametrize("sizes", [[1], [2], [1, 1], [3, 1, 8], [5, 9, 17, 2, 33]])
def test_small_trees(spark, sizes, monkeypatch):
    check(spark, [(f"g{g}", i, i % 3 == 1) for g, n in enumerate(sizes) for i in range(n)])


def test_blocks_are_linked(spark):
    """More than 1,024 rows of one group and null or repeated ids in others, so that links lead over blocks."""
    rows = [("é", i, i % 7 == 0) for i in range(2051)] + [(None, 5, True), (None, None, False), (None, 5, True), ("", 1, False)]
    check(spark, rows)


def test_more_groups_than_a_block_holds(spark):
    check(spark, [(f"g{g}", g, g % 5 == 0) for g in range(1030)])


def test_empty_dataset(spark):
    manifest = M.build(spark, spark.createDataFrame([], "grp string, id long, hash binary, claimed binary"))
    assert manifest.root is None
    assert M.prove(spark, manifest).count() == 0

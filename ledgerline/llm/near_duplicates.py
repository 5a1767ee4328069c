"""Classes of near-duplicate documents by ProbMinHash.

Texts become shingles of five words, weighted by how often they occur. For
each shingle, arrivals of a Poisson process whose rate is the weight fall on
random registers; a register keeps the shingle that arrives first, and a
shingle stops once its next arrival is later than every register's. Registers
agree with the probability Jaccard similarity of two texts. Bands of registers
give candidates, which count as links when the exact Jaccard similarity of
their shingles reaches the threshold. Classes are the connected parts.

Equal texts are joined first and stand for one text. Within a bucket of a
band, members are compared with one leader only, so a bucket of n members
gives less than n pairs. The first leader is the text that shares most buckets
with others, which is close to the original of a group of copies. Rounds with
random leaders follow among members that aren't connected yet, until a whole
round finds no link. What is left are buckets with members of several classes,
such as pages of one template. Their texts are compared exactly: two sets can
only be similar enough if they share one of their rarest shingles, so texts are
joined on those, and every pair from different classes is ruled in or out.

Null texts are alone. Texts without words belong together only when equal.
Texts of one to four words have one shingle. Rows that repeat an id count as
one document. Other columns aren't looked at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ledgerline.llm import words as W
from ledgerline.llm.bitmap import holds, taken
from ledgerline.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS = 25
ROWS = 5
REGISTERS = BANDS * ROWS
#: Shingles are counted by this many of their bits, which bounds the table of counts to 1 MB.
COUNT_BITS = 17


def shingles(chunk: W.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order, as (row, 32-bit hash, occurrences)."""
    found = W.words(chunk, W.folding("blanks"))
    value, first = W.runs(found, SHINGLE_WORDS)
    row = found.row[first]
    n_words = np.bincount(found.row, minlength=chunk.rows)
    parts = [(row.astype(np.uint64) << np.uint64(32)) | (value >> np.uint64(32))]
    for n in range(1, SHINGLE_WORDS):  # a short text is one shingle
        value, first = W.runs(found, n)
        short = n_words[found.row[first]] == n
        parts.append((found.row[first][short].astype(np.uint64) << np.uint64(32)) | (value[short] >> np.uint64(32)))
    key, times = np.unique(np.concatenate(parts), return_counts=True)
    return (key >> np.uint64(32)).astype(np.int64), (key & np.uint64(0xFFFFFFFF)).astype(np.uint32), times


def signatures(row: np.ndarray, shingle: np.ndarray, weight: np.ndarray, rows: int) -> np.ndarray:
    """The winning shingle of each register, for each text."""
    # Arrival time in the upper half, as a float's bits, which sort like the number; the shingle in the lower half.
    registers = np.full(rows * REGISTERS, np.uint64(0x7F800000) << np.uint64(32))
    state = W.mix(shingle.astype(np.uint64) + np.uint64(1))
    time = np.zeros(len(row))
    while len(row):
        state = W.mix(state + W.BASE)
        time = time - np.log(((state >> np.uint64(20)).astype(np.float64) + 1) / float(1 << 44)) / weight
        register = row * REGISTERS + ((state & np.uint64(0xFFFFF)) % np.uint64(REGISTERS)).astype(np.int64)
        arrival = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | shingle
        np.minimum.at(registers, register, arrival)
        last = (registers.reshape(rows, REGISTERS).max(axis=1) >> np.uint64(32)).astype(np.uint32).view(np.float32)
        live = time < last[row]
        row, shingle, weight, state, time = row[live], shingle[live], weight[live], state[live], time[live]
    return (registers & np.uint64(0xFFFFFFFF)).reshape(rows, REGISTERS)


def band_keys(winners: np.ndarray) -> np.ndarray:
    total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(winners), BANDS)).copy()
    for k in range(ROWS):
        total = total * W.BASE + winners[:, k::ROWS]
    return W.mix(total)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in W.chunks(batch.column("text")):
            row, shingle, times = shingles(chunk)
            keys = band_keys(signatures(row, shingle, 1 + np.log(times), chunk.rows))
            worded = np.bincount(row, minlength=chunk.rows) > 0
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).slice(chunk.first_row, chunk.rows) for c in ("id", "digest")),
                    W.as_lists(keys[worded].ravel().view(np.int64), worded * BANDS),
                ],
                ["id", "digest", "bands"],
            )


def _lister(needed: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(holds(needed, batch.column("id_hash").to_numpy())))
            for chunk in W.chunks(batch.column("text")):
                row, shingle, _ = shingles(chunk)
                ends = np.searchsorted(row, np.arange(chunk.rows + 1))
                packed = [shingle[a:b].tobytes() for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(chunk.first_row, chunk.rows), pa.array(packed, pa.binary())], ["id", "shingles"])

    return list_shingles


@F.pandas_udf(DoubleType())
def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Jaccard similarity of two packed, sorted sets of shingles."""

    def one(a: bytes, b: bytes) -> float:
        x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
        if min(len(x), len(y)) < THRESHOLD * max(len(x), len(y)):
            return 0.0
        both = np.concatenate((x, y))
        both.sort()
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        return shared / (len(both) - shared)

    return pd.Series([one(a, b) for a, b in zip(left, right)], dtype=float)


def _leader_pairs(members: DataFrame, seed: int) -> DataFrame:
    """Each bucket's members with its leader, where they aren't in one class yet."""
    order = -F.col("shared") if seed == 0 else F.xxhash64(F.lit(seed), "bucket", "id")
    leaders = (
        members.groupBy("bucket")
        .agg(F.min(F.struct(order.alias("order"), "id", "class")).alias("leader"), F.min("class").alias("low"), F.max("class").alias("high"))
        .where("low < high")
        .select(F.col("bucket").alias("of"), "leader")
    )
    return (
        members.join(leaders, F.col("bucket") == F.col("of"))
        .where(F.col("class") != F.col("leader.class"))
        .select(F.least("id", "leader.id").alias("a"), F.greatest("id", "leader.id").alias("b"))
        .distinct()
    )


def _shingle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.uint32)
        counts += np.bincount(values >> np.uint32(32 - COUNT_BITS), minlength=len(counts))
    slot = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), pa.array(counts[slot])], ["slot", "n"])


def _rare_shingles(counts: np.ndarray, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each text's rarest shingles: as many as it takes for similar texts to share one of them."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, places, sizes = [], [], []
            for packed in batch.column("shingles").to_pylist():
                values = np.frombuffer(packed, np.uint32)
                # The least overlap, rounded down a little so that it never is too large.
                n = len(values) - max(int(np.ceil(threshold * len(values) - 1e-6)), 1) + 1 if len(values) else 0
                order = np.lexsort((values, counts[values >> np.uint32(32 - COUNT_BITS)]))[:n]
                chosen.append(values[order].astype(np.int64))
                places.append(np.arange(n, dtype=np.int32))
                sizes.append(len(values))
            lengths = [len(c) for c in chosen]
            rows = batch.select(["id", "class"]).take(pa.array(np.repeat(np.arange(len(sizes)), lengths)))
            yield pa.RecordBatch.from_arrays(
                [
                    *rows.columns,
                    pa.array(np.concatenate([np.empty(0, np.int64), *chosen])),
                    pa.array(np.concatenate([np.empty(0, np.int32), *places])),
                    pa.array(np.repeat(np.array(sizes, np.int32), lengths)),
                ],
                ["id", "class", "shingle", "place", "size"],
            )

    return pick


def _remaining_pairs(spark: SparkSession, members: DataFrame, packed: DataFrame, threshold: float) -> DataFrame:
    """Pairs of different classes in mixed buckets that may be similar enough; no similar pair is missing."""
    mixed = members.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("bucket")
    texts = members.join(mixed, "bucket", "left_semi").select(F.col("id").alias("of"), "class").distinct()
    texts = materialize(spark, packed.join(texts, F.col("id") == F.col("of")).select("id", "class", "shingles"), "mixed")
    # Any fixed order of shingles gives all pairs; counts by the first bits are enough to put rare ones first.
    rows = texts.select("shingles").mapInArrow(_shingle_counts, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[rows["slot"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    kind = dict(texts.dtypes)["id"]
    rare = materialize(spark, texts.mapInArrow(_rare_shingles(counts, threshold), f"id {kind}, class {kind}, shingle long, place int, size int"), "rare")
    # A shingle's main class isn't joined with itself, so a large group of copies costs no pairs.
    main = rare.groupBy("shingle", "class").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle")
    main = main.agg(F.max(F.struct("n", "class")).alias("main"), F.count(F.lit(1)).alias("classes")).where("classes > 1")
    rare = materialize(spark, rare.join(main.select("shingle", F.col("main.class").alias("main")), "shingle"), "shared")
    left = rare.where("class != main").alias("x")
    pairs = left.join(rare.alias("y"), "shingle").where("x.class != y.class and (y.class = y.main or x.id < y.id)")
    # What the texts can still share from this shingle on has to reach the least overlap for their sizes.
    rest = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    pairs = pairs.where(rest + 1e-6 >= (F.col("x.size") + F.col("y.size")) * (threshold / (1 + threshold)))
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def connect(spark: SparkSession, links: DataFrame, name: str = "classes") -> DataFrame:
    """The smallest id of each linked id's connected part, as (id, class).

    Every round takes the least class among neighbours and then the class of
    that class, so long chains shrink fast. Only a count comes to the driver.
    """
    edges = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    found = materialize(spark, edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b")).select("id", F.least("id", "b").alias("class")), name)
    while True:
        near = edges.join(found, F.col("b") == F.col("id")).groupBy("a").agg(F.min("class").alias("near"))
        lower = found.join(near, F.col("id") == F.col("a"), "left").select("id", F.col("class").alias("was"), F.least("class", "near").alias("class"))
        onward = found.select(F.col("id").alias("at"), F.col("class").alias("next"))
        following = materialize(
            spark, lower.join(onward, F.col("class") == F.col("at"), "left").select("id", "was", F.least("class", "next").alias("class")), name
        )
        found = following.select("id", "class")
        if following.where("was != class").isEmpty():
            return found


def near_duplicate_classes(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document id: ``class_id``, the smallest id among its near duplicates."""
    texts = docs.select(F.col(id_column).alias("id"), "text")
    signed = materialize(
        spark,
        texts.where("text is not null")
        .withColumn("digest", F.unhex(F.md5("text")))
        .mapInArrow(_sign, f"id {dict(texts.dtypes)['id']}, digest binary, bands array<long>"),
        "signatures",
    )
    distinct = materialize(spark, signed.groupBy("digest").agg(F.min("id").alias("id"), F.first("bands").alias("bands")), "texts")
    members = materialize(spark, distinct.select("id", F.explode("bands").alias("bucket")), "bands")
    # Buckets of a single text are most of them; the rest is small.
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("bucket").alias("of"), "n")
    members = materialize(spark, members.join(sizes, F.col("bucket") == F.col("of")).select("id", "bucket", "n"), "buckets")
    central = members.groupBy(F.col("id").alias("of")).agg(F.sum("n").alias("shared"))
    members = materialize(
        spark, members.join(central, F.col("id") == F.col("of")).select("id", "bucket", "shared", F.col("id").alias("class")), "members"
    )
    # Texts are compared by their shingles; the bitmap leaves out most texts that share no bucket.
    needed = taken(members.select(F.xxhash64("id").alias("id_hash")), "id_hash")
    listed = texts.where("text is not null").withColumn("id_hash", F.xxhash64("id"))
    packed = materialize(spark, listed.mapInArrow(_lister(needed), f"id {dict(texts.dtypes)['id']}, shingles binary"), "shingles")
    left = packed.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = packed.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))

    def similar(pairs: DataFrame) -> DataFrame:
        alike = pairs.join(left, "a").join(right, "b").where(similarity("of_a", "of_b") >= threshold).select("a", "b")
        return materialize(spark, alike, "links")

    def merge(members: DataFrame, links: DataFrame) -> DataFrame:
        # A class stands for its members: only links between classes are followed.
        class_of = members.select(F.col("id").alias("of"), "class").distinct()
        for side in ("a", "b"):
            links = links.join(class_of, F.col(side) == F.col("of")).drop(side, "of").withColumnRenamed("class", side)
        joined = connect(spark, links.distinct()).select(F.col("id").alias("was"), F.col("class").alias("now"))
        lower = members.join(joined, F.col("class") == F.col("was"), "left")
        return materialize(spark, lower.select("id", "bucket", "shared", F.coalesce("now", "class").alias("class")), "members")

    for seed in count():
        links = similar(_leader_pairs(members, seed))
        if links.isEmpty():
            break
        members = merge(members, links)
    links = similar(_remaining_pairs(spark, members, packed, threshold))
    if not links.isEmpty():
        members = merge(members, links)
    classes = members.select(F.col("id").alias("of"), "class").distinct()
    firsts = signed.join(distinct.select("digest", F.col("id").alias("first")), "digest")
    rows = firsts.join(classes, F.col("first") == F.col("of"), "left").select("id", F.coalesce("class", "first").alias("class_id"))
    alone = texts.where("text is null").select("id", F.col("id").alias("class_id"))
    return rows.union(alone).groupBy(F.col("id").alias(id_column)).agg(F.min("class_id").alias("class_id"))

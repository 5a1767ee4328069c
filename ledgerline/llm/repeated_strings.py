"""Remove every byte that lies in a string of 200 bytes which also starts elsewhere.

Of all strings of that length, equal ones contain the same anchor: among their
parts of 73 bytes, the one with the least hash. Neighbouring strings mostly
share their anchor and form a run, so a corpus has one run per 50 bytes or so.

1. Runs are counted by anchor. An anchor that occurs once has no repeats.
2. Runs with equal anchors are compared as a whole. Equal ones repeat in full.
3. Where runs with one anchor differ, one of each kind is taken apart: its text
   goes to the task of the anchor, and its strings are compared one by one.
4. An anchor with more than ``TASK_RUNS`` runs could be too much for one task.
   Each of its runs is halved: of 200 bytes around the anchor, either the 64
   before it or the 64 after it belong to the string. With them the anchor is
   longer and fewer runs share it. Steps 1 to 3 follow for the halves, and
   those whose anchor is still too common are halved again.

Texts are UTF-8 bytes, null is empty, and matches never cross documents.
Overlapping matches count, also within one text. Texts of any length are
compared as a whole, and an empty table stays empty. Rows that repeat both id
and text are two documents with equal results. All columns stay; ``kept`` (bytes),
``n_bytes``, ``n_removed`` and ``n_spans`` are added or replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ledgerline.llm import words as W
from ledgerline.llm.bitmap import holds, taken
from ledgerline.session import materialize

LENGTH = 200
ANCHOR = 73
#: Strings that start in this many bytes are sampled at once, which takes about 60 times as much memory; places in them take 24 bits.
STEP = 1 << 18
PLACE = np.uint64((1 << 24) - 1)
#: One task compares the runs of an anchor up to this many, which take 2.6 MB at most.
TASK_RUNS = 1000
#: It takes up anchors until their runs have this many bytes, and needs about 50 times as much memory.
HELD_BYTES = 2 << 20

RUNS = "doc long, start int, n int, anchor long, content long"
PARTS = "doc long, start int, anchor long, at int, part binary"
SPANS = "doc long, start int, end int"


def sample(chunk: W.Chunk, contents: bool = True) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings with a common anchor: row, first start in the chunk, number of strings, hashes of the anchor and of all bytes.

    Without ``contents``, the last is the anchor's place in the run instead.
    """
    for low in range(0, len(chunk.data) - LENGTH + 1, STEP):
        data = chunk.data[low : low + STEP + LENGTH - 1]
        sums = W.running_sums(data)
        parts = W.mix((sums[ANCHOR:] - sums[:-ANCHOR]) * W.powers(W.INVERSE, len(sums))[: len(sums) - ANCHOR])
        least, width, window = (parts & ~PLACE) | np.arange(len(parts), dtype=np.uint64), 1, LENGTH - ANCHOR + 1
        while width < window:
            shift = min(width, window - width)
            least = np.minimum(least[:-shift], least[shift:])
            width += shift
        anchor = (least & PLACE).astype(np.int64)
        start = np.arange(len(anchor))
        row = np.repeat(np.arange(chunk.rows), np.diff(np.clip(chunk.offsets, low, low + len(data))))
        inside = row[: len(anchor)] == row[LENGTH - 1 :]
        anchor, start = anchor[inside], start[inside]
        if not len(start):
            continue
        # An anchor is at one place, so only a text's end can also part two runs.
        first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1))))
        n = np.diff(np.append(first, len(start)))
        at, place = start[first], anchor[first]
        last = W.mix(W.range_hash(sums, at, at + n + LENGTH - 1) + (place - at).astype(np.uint64)) if contents else place - at
        yield row[at], at + low, n, parts[place], last


def _sampler(wanted: np.ndarray | None = None, crowded: np.ndarray | None = None, in_crowd: bool = False) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All runs of the texts, or the bytes of those whose place is in the bitmap and whose anchor is crowded or isn't."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column("doc").to_numpy()
            for chunk in W.chunks(batch.column("text")):
                for row, at, n, anchor, last in sample(chunk, contents=wanted is None):
                    start, of = (at - chunk.offsets[row]).astype(np.int32), doc[chunk.first_row + row]
                    if wanted is None:
                        columns = [of, start, n.astype(np.int32), anchor.view(np.int64), last.view(np.int64)]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "start", "n", "anchor", "content"])
                        continue
                    seen = np.flatnonzero(holds(wanted, places(of, start)) & (holds(crowded, anchor) == in_crowd))
                    parts = [chunk.data[at[k] : at[k] + n[k] + LENGTH - 1].tobytes() for k in seen]
                    columns = [of[seen], start[seen], anchor[seen].view(np.int64), last[seen].astype(np.int32)]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(parts, pa.binary())], ["doc", "start", "anchor", "at", "part"])

    return run


def places(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    return W.mix(doc.astype(np.int64).view(np.uint64) + start.astype(np.uint64) * W.BASE)


def _add_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = places(batch.column("doc").to_numpy(), batch.column("start").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["place"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document, start and hash of every string of the parts."""
    for batch in batches:
        for chunk in W.chunks(batch.column("part").cast(pa.large_binary()).view(pa.large_string()), STEP):
            rows = slice(chunk.first_row, chunk.first_row + chunk.rows)
            n = np.diff(chunk.offsets) - LENGTH + 1
            ends = np.cumsum(n)
            row = np.repeat(np.arange(chunk.rows), n)
            offset = np.arange(len(row)) - (ends - n)[row]
            at = chunk.offsets[row] + offset
            start = (batch.column("start").to_numpy()[rows][row] + offset).astype(np.int32)
            yield batch.column("doc").to_numpy()[rows][row], start, W.range_hash(W.running_sums(chunk.data), at, at + LENGTH)


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Batches sorted by anchor, in lists of about ``HELD_BYTES`` between which no anchor is divided."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, len(batch), TASK_RUNS):
            part = batch.slice(at, TASK_RUNS)
            anchors = part.column("anchor").to_numpy()
            last = int(np.searchsorted(anchors, anchors[-1]))
            # The last anchor may go on, so it waits for what follows.
            if last and sum(b.nbytes for b in held) + part.nbytes > HELD_BYTES:
                yield [*held, part.slice(0, last)]
                held, part = [], part.slice(last)
            held.append(part)
    if held:
        yield held


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the strings that occur twice at one anchor. The batches are sorted by anchor."""
    for group in _whole_anchors(batches):
        docs, starts, hashes = zip(*_strings(iter(group)))
        _, kind, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        twice = times[kind] > 1
        doc, start = np.concatenate(docs)[twice], np.concatenate(starts)[twice]
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        new = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)))) if len(doc) else order
        last = np.append(new[1:], len(doc))[: len(new)] - 1
        yield pa.RecordBatch.from_arrays([pa.array(doc[new]), pa.array(start[new]), pa.array(start[last] + np.int32(LENGTH))], ["doc", "start", "end"])


@F.pandas_udf(StructType([StructField("kept", BinaryType()), StructField("n_spans", LongType())]))
def _cut(text: pd.Series, cuts: pd.Series) -> pd.DataFrame:
    def one(t: str | None, ranges: object) -> tuple[bytes, int]:
        data = (t or "").encode()
        if ranges is None:
            return data, 0
        kept, at, spans = [], -1, 0
        for start, end in sorted((c["start"], c["end"]) for c in ranges):
            if start > at:
                kept.append(data[max(at, 0) : start])
                spans += 1
            at = max(at, end)
        return b"".join(kept) + data[at:], spans

    return pd.DataFrame([one(t, c) for t, c in zip(text, cuts)], columns=["kept", "n_spans"])


def _halves(parts: DataFrame, width: int, more: int) -> DataFrame:
    """Each run in two: strings with ``more`` bytes before the anchor of ``width`` bytes, and those with as many after it, which join the anchor."""
    at = F.col("at")
    before = F.struct("start", (at - more).alias("at"), F.substring("part", F.lit(1), at - more + LENGTH).alias("part"))
    skipped = F.greatest(at - more + 1, F.lit(0))
    after = F.struct((F.col("start") + skipped).alias("start"), (at - skipped).alias("at"), F.substring("part", skipped + 1, F.octet_length("part")).alias("part"))
    # A run may have strings of one sort only.
    halves = parts.select("doc", F.inline(F.array(before, after))).where((at >= 0) & (F.octet_length("part") >= LENGTH))
    return halves.withColumns({"anchor": F.xxhash64(F.substring("part", at + 1, F.lit(width + more))), "content": F.xxhash64("part", "at")})


def _crowded_spans(spark: SparkSession, parts: DataFrame) -> DataFrame:
    """Spans of the strings that occur twice in runs whose anchors are too common for one task."""
    spans, width, crowded = [], ANCHOR, True
    while crowded:
        more = (LENGTH - width + 1) // 2
        halves = materialize(spark, _halves(parts, width, more), "halves")
        width += more
        kinds = materialize(spark, halves.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.first(F.struct("doc", "start", "at", "part")).alias("first")), "half-kinds")
        equal = kinds.where("n > 1").select(F.col("content").alias("of"))
        whole = halves.join(equal, F.col("content") == F.col("of"), "left_semi")
        spans.append(whole.select("doc", "start", (F.col("start") + F.octet_length("part")).alias("end")))
        # Stored, so that the joins can split an anchor that is very common.
        mixed = materialize(spark, kinds.groupBy(F.col("anchor").alias("of")).agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), "half-anchors")
        apart = lambda anchors: kinds.join(anchors, F.col("anchor") == F.col("of"), "left_semi").select("first.*", "anchor")
        few = apart(mixed.where(F.col("kinds") <= TASK_RUNS)).repartition("anchor").sortWithinPartitions("anchor")
        spans.append(few.mapInArrow(_compare, SPANS))
        # An anchor of full length is the string itself, so its runs are all equal.
        many = mixed.where(F.col("kinds") > TASK_RUNS)
        parts, crowded = apart(many), width < LENGTH and not many.isEmpty()
    return reduce(DataFrame.union, spans)


def repeated_spans(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """Byte ranges to remove, as (doc, start, end); they may overlap. ``texts`` has a number ``doc`` for every text."""
    runs = materialize(spark, texts.mapInArrow(_sampler(), RUNS), "runs")
    # Stored, so that the join can split an anchor that is very common.
    often = materialize(spark, runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("anchor").alias("of")), "anchors")
    repeated = materialize(spark, runs.join(often, F.col("anchor") == F.col("of"), "left_semi"), "repeated-runs")
    kinds = materialize(spark, repeated.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "start")).alias("first")), "kinds")
    equal = kinds.where("n > 1").select(F.col("content").alias("of"))
    whole = repeated.join(equal, F.col("content") == F.col("of"), "left_semi").select("doc", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("end"))
    anchors = kinds.groupBy(F.col("anchor").alias("of")).agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("runs"))
    mixed = anchors.where("kinds > 1").select("of")
    # All runs count, as any may pass the bitmap of places by chance. An anchor passes this one with all its runs or none.
    crowded = taken(anchors.where(F.col("runs") > TASK_RUNS), "of")
    apart = kinds.join(mixed, F.col("anchor") == F.col("of"), "left_semi").select("first.*")
    wanted = taken(apart.mapInArrow(_add_places, "place long"), "place")
    parts = texts.mapInArrow(_sampler(wanted, crowded), PARTS).repartition("anchor").sortWithinPartitions("anchor")
    found = whole.union(parts.mapInArrow(_compare, SPANS))
    if not crowded.any():
        return found
    return found.union(_crowded_spans(spark, texts.mapInArrow(_sampler(wanted, crowded, in_crowd=True), PARTS)))


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents with ``kept``, the bytes that no repeated string covers."""
    doc = F.xxhash64(F.col(id_column), F.col("text"))
    spans = repeated_spans(spark, docs.select(doc.alias("doc"), "text"))
    cuts = spans.groupBy(F.col("doc").alias("_doc")).agg(F.collect_list(F.struct("start", "end")).alias("_cuts"))
    results = ["kept", "n_bytes", "n_removed", "n_spans"]
    joined = docs.drop(*results).withColumn("_key", doc).join(cuts, F.col("_key") == F.col("_doc"), "left")
    return (
        joined.withColumn("_result", _cut("text", "_cuts"))
        .withColumns({"kept": F.col("_result.kept"), "n_spans": F.col("_result.n_spans")})
        .withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
        .withColumn("n_removed", F.col("n_bytes") - F.octet_length("kept"))
        .drop("_key", "_doc", "_cuts", "_result")
    )

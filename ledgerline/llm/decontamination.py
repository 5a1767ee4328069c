"""Find benchmark passages in documents with a prefix-filtered join.

Every item is cut into windows of ten words. A document contains a window when
it has all its shingles, in order. So it must have the window's rarest shingle,
and only that one is joined: shingles are ordered by how often the corpus has
them, the rarest of a window is its prefix, and its place in the document says
where the window would start. Windows that would run over the text's ends are
dropped, and the others are compared word by word.

While reading texts, a bitmap of fixed size drops most shingles that no item
has; what passes by chance is dropped by the join.

Words are runs of letters, digits and non-ASCII characters, with A to Z
lower-cased. Null and empty texts have no words and no hits. Items without
words have no windows; items of fewer than ten words are one window. Items that
repeat an id count once. Documents are matched row by row, so rows that repeat
an id get results of their own. All other columns are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import words as W
from ledgerline.llm.bitmap import holds, taken
from ledgerline.session import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 5

_TABLE = "letters and digits"
_WINDOWS = "item string, n int, words array<long>, shingles array<long>"
_HITS = "id {}, n_words long, hits array<struct<shingle:long,at:int,before:int,around:array<long>>>"


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of items, each with its words and its shingles."""
    for batch in batches:
        rows = []
        for chunk in W.chunks(batch.column("text")):
            found = W.words(chunk, W.folding(_TABLE))
            ends = np.searchsorted(found.row, np.arange(chunk.rows + 1))
            for k, (a, b) in enumerate(zip(ends, ends[1:])):
                item, n = batch.column("item")[chunk.first_row + k].as_py(), min(WINDOW_WORDS, b - a)
                for at in range(a, b - n + 1) if n else ():
                    one = W.Words(found.hash[at : at + n], found.row[at : at + n], found.start, found.end)
                    shingle, _ = W.runs(one, min(n, SHINGLE_WORDS))
                    rows.append((item, int(n), one.hash.view(np.int64), shingle.view(np.int64)))
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())))], ["item", "n", "words", "shingles"])


def _finder(bitmap: np.ndarray, lengths: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = WINDOW_WORDS - 1
        for batch in batches:
            for chunk in W.chunks(batch.column("text")):
                found = W.words(chunk, W.folding(_TABLE))
                first_word = np.searchsorted(found.row, np.arange(chunk.rows + 1))
                at, shingle = [], []
                for length in lengths:
                    value, first = W.runs(found, length)
                    seen = holds(bitmap, value)
                    at.append(first[seen])
                    shingle.append(value[seen])
                at, shingle = np.concatenate(at), np.concatenate(shingle)
                order = np.argsort(at, kind="stable")
                at, shingle = at[order], shingle[order]
                row = found.row[at]
                low, high = np.maximum(at - reach, first_word[row]), np.minimum(at + reach + 1, first_word[row + 1])
                spans = high - low
                flat = np.repeat(low - np.concatenate(([0], np.cumsum(spans)[:-1])), spans) + np.arange(spans.sum()) if len(at) else np.empty(0, np.int64)
                hits = pa.StructArray.from_arrays(
                    [
                        pa.array(shingle.view(np.int64)),
                        pa.array((at - first_word[row]).astype(np.int32)),
                        pa.array((at - low).astype(np.int32)),
                        W.as_lists(found.hash[flat].view(np.int64), spans),
                    ],
                    ["shingle", "at", "before", "around"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(chunk.first_row, chunk.rows),
                        pa.array(np.diff(first_word)),
                        W.as_lists(hits, np.bincount(row, minlength=chunk.rows)),
                    ],
                    ["id", "n_words", "hits"],
                )

    return find


def benchmark_hits(spark: SparkSession, docs: DataFrame, items: DataFrame, id_column: str = "doc_id", item_column: str = "item_id") -> DataFrame:
    """One row per document: ``n_words``, the merged word ``spans`` inside windows of items, and the ``items`` found."""
    texts = docs.select(F.col(id_column).alias("id"), "text")
    windows = materialize(spark, items.select(F.col(item_column).cast("string").alias("item"), "text").mapInArrow(_windows, _WINDOWS), "windows")
    lengths = sorted(r["n"] for r in windows.select(F.least("n", F.lit(SHINGLE_WORDS)).alias("n")).distinct().collect())
    found = materialize(
        spark,
        texts.mapInArrow(_finder(taken(windows.select(F.explode("shingles").alias("shingle")), "shingle"), lengths or [SHINGLE_WORDS]), _HITS.format(dict(texts.dtypes)["id"])).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "shingle-hits",
    )
    hits = found.select("row", "n_words", F.explode("hits").alias("hit")).select("row", "n_words", "hit.*")
    # Order the shingles by how often documents have them; a window's prefix is its rarest.
    known = windows.select(F.explode("shingles").alias("shingle")).distinct()
    counts = hits.join(known, "shingle", "left_semi").groupBy("shingle").agg(F.count(F.lit(1)).alias("n_found"))
    placed = windows.select("item", "n", "words", F.posexplode("shingles").alias("offset", "shingle"))
    prefixes = (
        placed.join(counts, "shingle", "left")
        .groupBy("item", "words")
        .agg(F.min(F.struct(F.coalesce("n_found", F.lit(0)).alias("n_found"), "shingle", "offset", "n")).alias("rarest"))
        .where("rarest.n_found > 0")
        .select("item", "words", "rarest.shingle", "rarest.offset", "rarest.n")
    )
    # Equal windows of several items are compared once.
    prefixes = prefixes.groupBy("shingle", "offset", "n", "words").agg(F.collect_set("item").alias("window_items"))
    start = F.col("at") - F.col("offset")
    matched = (
        hits.join(prefixes, "shingle")
        .where((start >= 0) & (start + F.col("n") <= F.col("n_words")))
        .where(F.slice("around", F.col("before") - F.col("offset") + 1, F.col("n")) == F.col("words"))
        .select("row", F.struct(start.alias("start"), (start + F.col("n")).alias("end")).alias("span"), "window_items")
    )
    merged = matched.groupBy("row").agg(
        F.sort_array(F.collect_set("span")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("window_items")))).alias("items")
    )
    return found.select("row", F.col("id").alias(id_column), "n_words").join(merged, "row", "left").drop("row")


def covered_words(spans: str = "spans") -> Column:
    """Words inside any of the sorted spans."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto"))
    step = lambda s, x: F.struct(
        (s["n"] + F.greatest(x["end"] - F.greatest(x["start"], s["upto"]), F.lit(0))).cast("long").alias("n"), F.greatest(s["upto"], x["end"]).alias("upto")
    )
    return F.coalesce(F.aggregate(F.col(spans), start, step, lambda s: s["n"]), F.lit(0).cast("long"))

"""Remove passages that repeat across or within documents, by whole sentences.

From every sentence a span runs over the next sentences until it holds at least
two sentences and 20 words. Spans are hashed and joined over the corpus; the
first one in order of document id and place stays, and every sentence that
another one covers is removed. Where a span ends depends only on the sentences
in it, so equal passages give equal spans in any document.

Case and white space don't matter. Null texts stay null and empty ones empty.
Texts too short for a span are left alone. Rows that repeat both id and text
count as one document. All columns of the documents stay; ``n_removed`` (bytes
of text, long) is added or replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.llm import words as W
from ledgerline.session import materialize

SPAN_SENTENCES = 2
SPAN_WORDS = 20
SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?]+\s*|\n\s*|\Z)")


def spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, end and hash of the span that begins at each sentence."""
    bounds, sizes, digests = [], [], []
    for m in SENTENCE.finditer(text):
        if found := m[0].lower().split():
            bounds.append((m.start(), m.end()))
            sizes.append(len(found))
            digests.append(xxhash.xxh64_digest(" ".join(found)))
    end = n_words = 0
    for at, (start, _) in enumerate(bounds):
        while end < len(bounds) and (end - at < SPAN_SENTENCES or n_words < SPAN_WORDS):
            n_words += sizes[end]
            end += 1
        if end - at < SPAN_SENTENCES or n_words < SPAN_WORDS:
            return
        yield start, bounds[end - 1][1], xxhash.xxh64_intdigest(b"".join(digests[at:end])) - (1 << 63)
        n_words -= sizes[at]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in W.chunks(batch.column("text")):
            rows = range(chunk.first_row, chunk.first_row + chunk.rows)
            found = [(k, *span) for k in rows for span in spans(batch.column("text")[k].as_py() or "")]
            row, start, end, value = zip(*found) if found else ([], [], [], [])
            keys = batch.select(["id", "text_hash"]).take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*keys.columns, pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(value, pa.int64())], ["id", "text_hash", "start", "end", "span"]
            )


@F.pandas_udf(StringType())
def without(text: pd.Series, cuts: pd.Series) -> pd.Series:
    """The texts without the characters inside any cut."""

    def one(t: str | None, ranges: object) -> str | None:
        if t is None or ranges is None:
            return t
        kept, at = [], 0
        for start, end in sorted((c["start"], c["end"]) for c in ranges):
            kept.append(t[at:start])
            at = max(at, end)
        return "".join(kept) + t[at:]

    return pd.Series([one(t, c) for t, c in zip(text, cuts)], dtype=object)


def remove_repeated_spans(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents without the sentences of spans that occur earlier in the corpus."""
    texts = docs.select(F.col(id_column).alias("id"), "text", F.xxhash64("text").alias("text_hash"))
    schema = f"id {dict(texts.dtypes)['id']}, text_hash long, start int, end int, span long"
    found = materialize(spark, texts.mapInArrow(_find, schema), "spans")
    place = F.struct("id", "text_hash", "start")
    ends = found.groupBy("span").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    # Stored, so that the join can split a span that is very common.
    first = materialize(spark, ends.where("first < last").select(F.col("span").alias("of"), "first"), "first-spans")
    later = found.join(first, F.col("span") == F.col("of")).where(place != F.col("first"))
    cuts = later.groupBy("id", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("_cuts"))
    cuts = cuts.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "_cuts")
    joined = docs.join(cuts, F.col(id_column).eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (
        joined.withColumn("_before", size)
        .withColumn("text", without("text", "_cuts"))
        .withColumn("n_removed", F.col("_before") - size)
        .select(*[c for c in docs.columns if c != "n_removed"], "n_removed")
    )

"""Token totals per source, language and tokenizer version, kept up to date by signed changes.

A batch of changes holds texts with a sign: 1 for an inserted text, -1 for a
deleted one. A revised text is a deletion of the old and an insertion of the
new; a new tokenizer version is the same with two versions. Each batch is
summed to one row per group and stored beside the earlier ones, so totals are
sums of small rows and no text is ever counted twice.

Commits are idempotent. A batch's sums are written under a name of their own,
and a line in the commit log makes them count. A batch that was committed
before is skipped, sums of an attempt that broke off have no line, and if two
attempts get a line, the first by name counts.

Null texts have no tokens but count as documents; null sources and languages
are groups of their own. Empty batches are committed as such.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the byte-pair vocabularies split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are counted in pieces that end at a line or a blank, to bound the memory of one call.
PIECE_CHARS = 1 << 20
GROUP = ("source", "lang", "tokenizer")
SUMS = "source string, lang string, tokenizer string, docs long, tokens long, batch string, attempt string"
LOG = "batch string, attempt string"


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def count_tokens(spark: SparkSession, docs: DataFrame, vocabulary: str) -> DataFrame:
    """The documents with ``tokens`` instead of ``text``. The vocabulary, a file of fixed size, goes to every executor."""
    ranks = spark.sparkContext.broadcast(read_ranks(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("counted", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={})
        for batch in batches:
            sizes = [sum(len(encoding.encode_ordinary(p)) for p in pieces(t.as_py() or "")) for t in batch.column("text")]
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(sizes, pa.int64())], [*rest.schema.names, "tokens"])

    kept = docs.select("text", *[c for c in docs.columns if c not in ("text", "tokens")])
    return kept.mapInArrow(count, ", ".join([*(f"`{n}` {t}" for n, t in kept.dtypes if n != "text"), "tokens long"]))


def pieces(text: str) -> Iterator[str]:
    """Cut a long text before white space, where the split never joins words."""
    at = 0
    while len(text) - at > PIECE_CHARS:
        end = next((k for k in range(at + PIECE_CHARS, at + PIECE_CHARS // 2, -1) if text[k].isspace() and not text[k - 1].isspace()), at + PIECE_CHARS)
        yield text[at:end]
        at = end
    yield text[at:]


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, or an empty one before its first row."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    there = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.schema(schema).parquet(path) if there else spark.createDataFrame([], schema)


def commit(spark: SparkSession, store: str, batch: str, changes: DataFrame, vocabulary: str, tokenizer: str) -> bool:
    """Add a batch of signed texts (source, lang, text, sign) to the totals in ``store``; false if it was there already."""
    if not _stored(spark, f"{store}/log", LOG).where(F.col("batch") == batch).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    counted = count_tokens(spark, changes.select("source", "lang", "text", "sign"), vocabulary)
    sums = counted.groupBy("source", "lang").agg(F.sum(F.col("sign").cast("long")).alias("docs"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    named = sums.select("source", "lang", F.lit(tokenizer).alias("tokenizer"), "docs", "tokens", F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"))
    named.write.mode("append").parquet(f"{store}/sums")
    spark.createDataFrame([(batch, attempt)], LOG).coalesce(1).write.mode("append").parquet(f"{store}/log")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version over all committed batches."""
    counts = _stored(spark, f"{store}/log", LOG).groupBy("batch").agg(F.min("attempt").alias("attempt"))
    sums = _stored(spark, f"{store}/sums", SUMS).join(counts, ["batch", "attempt"], "left_semi")
    return sums.groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs != 0 or tokens != 0")

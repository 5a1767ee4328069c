"""From raw documents to the shards of a training corpus.

Every stage takes the documents that the stage before it kept, and all but the
last return the columns of ``documents``. ``run`` writes each stage's result as
Parquet into the shared folder and goes on from there, so a lost executor
costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, language, mixing, near_duplicates, sharding
from ledgerline.llm.expressions import word_count
from ledgerline.session import materialize

#: Documents whose main language has a smaller share of their letters are rejected.
LEAST_LANGUAGE_SHARE = 0.5
SHARD_BYTES = 64 << 20


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents with a main language, as told by a model of the labelled ones."""
    found = language.identify(docs, language.fit(docs))
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SHARE)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every class of near duplicates, the one with the smallest id. Ids may be null or shared."""
    rows = materialize(spark, docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    classes = near_duplicates.near_duplicate_classes(spark, rows, "_row")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    first = classes.join(rows.select("_row", "doc_id"), "_row").groupBy("class_id").agg(F.min(order)["_row"].alias("_row"))
    return rows.join(first.select("_row"), "_row", "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    # What a document holds depends on its text alone, so ids may be null or shared.
    keyed = docs.withColumn("_text", F.md5("text"))
    hit = decontamination.benchmark_hits(spark, keyed, items, "_text").where("spans is not null").select("_text")
    return keyed.join(hit, "_text", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until each source has its weight."""
    totals = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))
    goals = materialize(spark, mixing.targets(materialize(spark, mixing.cyclic_weights(totals), "weights")), "targets")
    # The text is part of the key, so that documents without an id aren't all taken or all left.
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    return mixing.emit(mixing.plan_repeats(keyed, goals, "_key")).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its shard and its slot there."""
    placed = sharding.with_coordinates(docs)
    items = materialize(spark, placed.select("size", "at_order", *sharding.DIMENSIONS), "shard-items")
    tree = sharding.build_tree(items, sharding.shards_for(items, SHARD_BYTES))
    return sharding.assign(placed, tree)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

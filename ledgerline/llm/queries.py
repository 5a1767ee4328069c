"""The operators applied to a folder of corpus tables: ``documents``, ``benchmark``, ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, language, manifest, mixing, near_duplicates, quality, repeated_strings, secret_scan, sentence_spans, sharding, source_divergence, warc
from ledgerline.llm.expressions import word_count
from ledgerline.session import materialize, work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it passes its group's adaptive limits."""
    measured = materialize(spark, quality.measure(table(spark, data_dir, "documents")).drop("text"), "measures")
    return quality.judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *[m.name for m in quality.MEASURES]
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(spark, table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with cyclic source weights takes from every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = materialize(spark, docs, "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    goals = materialize(spark, mixing.targets(mixing.cyclic_weights(totals)), "targets")
    return mixing.plan_repeats(sized, goals).select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie inside passages of benchmark items."""
    found = decontamination.benchmark_hits(spark, table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        decontamination.covered_words().alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.col("spans").isNotNull().alias("contaminated"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document, with shards of near equal bytes."""
    docs = sharding.with_coordinates(table(spark, data_dir, "documents"))
    checked = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    items = materialize(spark, checked.drop("text", "source", "lang", "n_chars"), "shard-items")
    placed = sharding.assign(items, sharding.build_tree(items, shards))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that occur earlier in the corpus."""
    kept = sentence_spans.remove_repeated_spans(spark, table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_removed", "text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.fit(docs.where(~F.col("held_out")))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages as read back from the archives they were written to."""
    path = work_dir(spark, "archives")
    warc.write_archives(warc.with_record_types(table(spark, data_dir, "pages")), path)
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    records = warc.read_archives(spark, path).where("status = 'record'")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere too."""
    kept = repeated_strings.remove_repeated_strings(spark, table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document by kind, with their places."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(secret_scan.listed(base), 256).alias("base_sha256"), secret_scan.listed(F.col("secrets")).alias("spans")
    )


def source_divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set them apart."""
    return source_divergence.source_divergence(spark, table(spark, data_dir, "documents"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest's proof for every document, checked against rows of which some had their length changed by one."""
    docs = table(spark, data_dir, "documents")
    row = lambda n_chars: manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    longer = F.when(changed, F.col("n_chars").cast("decimal(20,0)") + 1).otherwise(F.col("n_chars"))
    built = manifest.build(spark, docs.select(F.col("lang").alias("grp"), F.col("doc_id").alias("id"), row(F.col("n_chars")).alias("hash"), row(longer).alias("claimed")))
    text = lambda c: F.lower(F.hex(c))
    return manifest.prove(spark, built).select(
        F.col("id").alias("doc_id"),
        text("hash").alias("leaf"),
        text("subroot").alias("subroot"),
        F.lit(built.root and built.root.hex()).cast("string").alias("root"),
        F.sha2(text("proof"), 256).alias("proof_sha256"),
        text("folded").alias("folded_root"),
        "verified",
    )

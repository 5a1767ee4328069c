"""Measure how far the sources of a language differ in their words, and by which words.

Texts are split into chunks at blanks, and each document's distinct chunks are
counted. A task takes a chunk apart into terms when it first meets it and looks
the terms up from then on, so that common chunks are read once per task. Each
document's terms are put together from its chunks, which gives occurrences and
distinct documents per source. Only those counts are shuffled, once, and terms
that too few documents have are gone before anything is compared.

Null texts, languages and sources are empty ones. Texts of any length are read
as a whole. Every row counts as a document of its own, repeated ones too. A
source without any term has the same share of all terms; a language without
kept terms has pairs of value 0 and no terms. An empty table gives no rows.
Other columns aren't looked at.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: Shares are whole numbers; this one stands for all terms.
ALL = 1_000_000_000
#: A task hands on its counts, and forgets chunks, once it holds this many.
HELD = 1_000_000

#: ASCII letters in lower case, and other bytes that are no part of terms as blanks.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
COUNTS = "lang string, source string, term string, n long, n_docs long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each source."""
    occurrences: dict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)
    documents: dict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)
    terms_of: dict[bytes, list[bytes]] = {}

    def hand_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in occurrences.items():
            names = [pa.array([name] * len(counts), pa.string()) for name in (lang, source)]
            own = documents[lang, source]
            terms, n, n_docs = pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64()), pa.array(map(own.__getitem__, counts), pa.int64())
            yield pa.RecordBatch.from_arrays([*names, terms.cast(pa.string()), n, n_docs], ["lang", "source", "term", "n", "n_docs"])
        occurrences.clear()
        documents.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            group = lang.as_py(), source.as_py()
            found: dict[bytes, int] = {}
            for chunk, n in Counter(text.as_py().split()).items():
                terms = terms_of.get(chunk)
                if terms is None:
                    terms = terms_of[chunk] = chunk.translate(FOLDED).split()
                for term in terms:
                    found[term] = found.get(term, 0) + n
            counts = occurrences[group]
            held -= len(counts)
            counts.update(found)
            documents[group].update(found.keys())
            held += len(counts)
            if held > HELD:
                yield from hand_on()
                held = 0
            if len(terms_of) > HELD:
                terms_of.clear()
    yield from hand_on()


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences of each term that enough documents of its language have: lang, source, term, n."""
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    # One shuffle brings a term's counts together; a task has handed on each of them once per source.
    counts = texts.mapInArrow(_count_terms, COUNTS).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    by_term = counts.groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    return by_term.where(F.col("n_docs") >= LEAST_DOCUMENTS).select("lang", "term", F.inline("counts"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all occurrences, as a whole number from 1. Without terms, there is no share to use."""
    wide = lambda c: c.cast("decimal(18,0)")
    return 1 + F.call_function("div", wide(F.lit(ALL)) * wide(n + 2), wide(F.greatest(total + 2 * terms, F.lit(1))))


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of sources, the sum of the differences over the terms of a batch. Rows hold one term's shares in all sources of a language."""
    for batch in batches:
        for lang in batch.column("lang").unique():
            rows = batch.filter(pa.compute.equal(batch.column("lang"), lang)).column("shares")
            shares = rows.flatten().to_numpy().reshape(len(rows), -1).T.copy()
            for at, p in enumerate(shares):
                value = ((p - shares) ** 2 // (p + shares)).sum(axis=1)
                columns = [pa.array([lang.as_py()] * len(value), pa.string()), pa.array(np.full(len(value), at, np.int32)), pa.array(np.arange(len(value), dtype=np.int32)), pa.array(value)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "at", "other", "value"])


def source_divergence(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """How far each source is from the others of its language (part ``pair``), and its most outstanding terms (part ``term``)."""
    counts = materialize(spark, count_terms(docs), "term-counts")
    # In a language, sources are numbered in order, so that a term's shares can be a list.
    groups = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = counts.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"), F.sum("n").alias("lang_total"))
    groups = groups.join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0)
    groups = materialize(spark, groups.withColumn("at", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1), "sources")

    known = counts.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("n_terms")))
    by_lang = groups.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", share(F.lit(0), F.col("total"), F.col("n_terms")).alias("p")))), lambda s: s["p"]).alias("unseen"))
    by_term = known.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("at", "p"))).alias("seen")).join(by_lang, "lang")
    shares = by_term.select("lang", F.transform("unseen", lambda p, at: F.coalesce(F.try_element_at("seen", at), p)).alias("shares"))
    # Equal shares add nothing; with them, languages without kept terms have pairs too.
    shares = shares.union(by_lang.select("lang", F.transform("unseen", lambda _: F.lit(1).cast("long"))))
    sums = shares.mapInArrow(_compare_sources, "lang string, at int, other int, value long").groupBy("lang", "at", "other").agg(F.sum("value").alias("value"))
    name = lambda at, source: groups.select("lang", F.col("at").alias(at), F.col("source").alias(source))
    pairs = sums.where("at != other").join(name("at", "source"), ["lang", "at"]).join(name("other", "item"), ["lang", "other"])
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    outstanding = known.join(whole, ["lang", "term"]).withColumn("q", share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))).where("p > q")
    outstanding = outstanding.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), difference(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(outstanding.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS))

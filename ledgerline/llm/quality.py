"""Quality rules whose limits adapt to each language and source.

One pass over the texts measures every document. Quantile sketches of the
measures are kept per language and source; they merge, so a group that is too
small to judge itself takes the merged sketch of its language. A document
passes when each measure lies within its group's quartiles, widened by a
multiple of their distance.

Null texts measure as empty ones. Null languages and sources form groups of
their own. Rows that repeat are judged alike, and all other columns stay; a
column that has the name of a measure is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.expressions import let, words_of

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SKETCH_K = 400


@dataclass(frozen=True)
class Measure:
    """A measured quantity, the least distance of quartiles to assume, and the sides that are limited."""

    name: str
    spread: float
    below: bool = False


MEASURES = (
    Measure("symbols_per_word", 0.05),
    Measure("dup_line_share", 0.10),
    Measure("repeat_word_share", 0.05),
    Measure("chars_per_word", 1.0, below=True),
)


def _repeated_words(words: Column) -> Column:
    """Words inside windows that occur at least twice in one text."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            placed,
            lambda p: F.filter(
                p,
                lambda e, j: F.coalesce(F.get(p, j - 1)["h"] == e["h"], F.lit(False))
                | F.coalesce(F.get(p, j + 1)["h"] == e["h"], F.lit(False)),
            ),
        )
        starts = F.sort_array(F.transform(twice, lambda e: e["i"]))
        gaps = let(
            starts,
            lambda s: F.transform(s, lambda at, j: F.least(F.coalesce(F.get(s, j + 1) - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))),
        )
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(
        hashes,
        lambda h: F.slice(
            F.transform(h, lambda _, i: F.xxhash64(F.slice(h, i + 1, WINDOW_WORDS))),
            1,
            F.greatest(F.size(h) - (WINDOW_WORDS - 1), F.lit(0)),
        ),
    )
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0).cast("long")))


def measure(docs: DataFrame) -> DataFrame:
    """The documents with their counts, the verdict of the fixed base rule, and the shares that the adaptive rules judge."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(
        words_of(F.col("text")),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    out = (
        docs.withColumn("_counts", counts)
        .withColumn("_lines", let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"))
    )
    n = F.greatest(F.col("n_words"), F.lit(1))
    return (
        out.withColumns({c: F.col(f"_counts.{c}") for c in ("n_words", "word_chars", "n_repeat_words")})
        .withColumn("n_dup_lines", (F.col("_lines.n") - F.col("_lines.distinct")).cast("long"))
        .withColumns(
            {
                "symbols_per_word": F.col("n_symbols") / n,
                "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("_lines.n"), F.lit(1)),
                "repeat_word_share": F.col("n_repeat_words") / n,
                "chars_per_word": F.col("word_chars") / n,
                "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
            }
        )
        .drop("_counts", "_lines")
    )


def limits(measured: DataFrame, least_docs: int = 50, widening: float = 3.0) -> DataFrame:
    """For each language and source, the lowest and highest value allowed of every measure."""
    own = (
        measured.where(~F.col("base_failed"))
        .groupBy("lang", "source")
        .agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m.name, SKETCH_K).alias(m.name) for m in MEASURES])
    )
    merged = own.groupBy(F.col("lang").alias("of_lang")).agg(*[F.kll_merge_agg_double(m.name).alias(f"{m.name}_all") for m in MEASURES])
    both = own.join(merged, F.col("lang").eqNullSafe(F.col("of_lang")))
    columns = []
    for m in MEASURES:
        sketch = F.when(F.col("n") >= least_docs, F.col(m.name)).otherwise(F.col(f"{m.name}_all"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        room = widening * F.greatest(high - low, F.lit(m.spread))
        columns += [(low - room).alias(f"{m.name}_min"), (high + room).alias(f"{m.name}_max")]
    return both.select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), *columns)


def judge(measured: DataFrame, least_docs: int = 50, widening: float = 3.0) -> DataFrame:
    """Measured documents with ``kept``: true when the base rule and all limits of their group are met.

    ``measured`` is read twice, so pass a stored table when its texts are large.
    """
    rules = limits(measured, least_docs, widening)
    within = reduce(
        Column.__and__,
        [(F.col(m.name) <= F.col(f"{m.name}_max")) & ((F.col(m.name) >= F.col(f"{m.name}_min")) if m.below else F.lit(True)) for m in MEASURES],
    )
    joined = measured.join(
        rules,
        F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source")),
        "left",
    )
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False))).drop(*rules.columns)

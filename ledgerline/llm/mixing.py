"""Mix sources to target weights by repeating documents.

Words are totalled per source, each source's target gives a repetition rate,
and a document is emitted ``floor(rate)`` times plus once more with the
probability of the fraction, drawn from a hash of its id and a seed, so that
reruns agree.

Null texts have no words. A null source is a source of its own. A source
without words gets the target 0. Rows that repeat one id are drawn alike. An
empty table gives an empty mix. All columns of the documents stay; columns
named like the results are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.expressions import unit_hash

MAX_REPEATS = 3
SEED = 20_250_601


def cyclic_weights(totals: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights for sources in code-point order, null last. ``totals`` has one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return totals.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")))


def targets(weighted: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source.

    All words are shared by weight. A source that would exceed
    ``max_repeats`` times its size stops there, and the rest is shared anew
    among the others, until none is above. Every pass reads one row of sums.
    """
    limit = max_repeats * F.col("source_size")
    level, full = None, F.lit(False)
    while True:
        row = weighted.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(full, limit).otherwise(0)).alias("spent"),
            F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if not row["weight"]:
            break
        now = (row["words"] - row["spent"]) / row["weight"]
        if now == level:
            break
        level = now
        full = F.col("weight") * F.lit(level) >= limit
    share = F.lit(0.0) if level is None else F.col("weight") * F.lit(level)
    return weighted.withColumn("target", F.least(share, limit.cast("double")))


def plan_repeats(sized: DataFrame, goals: DataFrame, id_column: str = "doc_id", seed: int = SEED) -> DataFrame:
    """Give each document the number of times that the mix emits it.

    ``sized`` has ``source`` and ``size``; ``goals`` has one row per source
    with ``source_size`` and ``target``.
    """
    goals = goals.select(F.col("source").alias("goal_source"), F.col("source_size").alias("goal_size"), F.col("target").alias("goal_target"))
    rate = F.when(F.col("goal_size") > 0, F.col("goal_target") / F.col("goal_size")).otherwise(0.0)
    whole = F.floor(rate)
    return (
        sized.join(goals, F.col("source").eqNullSafe(F.col("goal_source")))
        .withColumn("repeats", (whole + (unit_hash(F.col(id_column), seed=seed) < rate - whole).cast("long")).cast("int"))
        .withColumns({"source_size": F.col("goal_size"), "target": F.col("goal_target")})
        .drop("goal_source", "goal_size", "goal_target")
    )


def emit(planned: DataFrame) -> DataFrame:
    """One row for each time that a document is taken."""
    copies = F.explode(F.array_repeat(F.lit(1), F.col("repeats")))
    return planned.where("repeats > 0").withColumn("_copy", copies).drop("_copy", "repeats")

"""Per-key time-series operators that stay balanced when one key is huge.

A window partitioned by customer puts all of a customer's rows in one task;
one business customer can hold a large share of all transactions. These
operators split every series into blocks of days instead. What crosses a
block's start is carried through a small table (one row per key and block), or,
for ``range_totals``, copied to the next block:

* ``range_totals``   - sums over ``[t - days, t]`` (inclusive, range frame)
* ``running_totals`` - sums of all earlier rows in a total order (rows frame)
* ``latest_before``  - as-of lookup of the latest row at or before ``t``
* ``sliding_state``  - figures of daily state up to many different days at once

Rows are shuffled once, with the columns that they keep, and every frame only
grows, so the work is linear in the number of rows. No row is dropped or
sampled. Totals are exact for integers and decimals.

Rows without a key form one series, which is not split. ``split=False`` takes a
plain window for every key, for series that are known to be short.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import MICROS_PER_DAY

#: Long enough that most keys have far fewer blocks than rows.
BLOCK_DAYS = 32
#: Blocks of ``range_totals``. A value is copied to the next block if windows there reach back to it.
REACH_BLOCK_DAYS = 64

_AT = "_at"
_BLOCK = "_block"
_ASKED = "_asked"


def _block(keys: list[str], us: Column, split: bool = True, days: int = BLOCK_DAYS) -> Column:
    """The block of a row; all rows of a series without a key, or that is not split, share one."""
    if not split:
        return F.lit(0).cast("long")
    nameless = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
    return F.when(nameless, F.lit(0).cast("long")).otherwise(F.floor(us / F.lit(days * MICROS_PER_DAY)).cast("long"))


def _carried(rows: DataFrame, keys: list[str], names: list[str], within: Window, split: bool) -> DataFrame:
    """Running sums of the columns ``_v_<name>`` as ``<name>``: the sum inside the block plus the totals of earlier blocks."""
    inside = rows.select("*", *[F.sum(f"_v_{n}").over(within).alias(n) for n in names]).drop(*[f"_v_{n}" for n in names])
    if not split:
        return inside
    blocks = rows.groupBy(*keys, _BLOCK).agg(*[F.sum(f"_v_{n}").alias(n) for n in names])
    earlier = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(*keys, _BLOCK, *[F.sum(n).over(earlier).alias(f"_p_{n}") for n in names])
    out = inside.join(before, [*keys, _BLOCK], "left")
    sums = {n: F.col(n) + F.coalesce(f"_p_{n}", F.lit(0)) for n in names}
    return out.withColumns(sums).drop(*[f"_p_{n}" for n in names])


def _reached(keys: list[str], days: int, split: bool) -> Column:
    """The blocks with windows of ``days`` days that a value at ``_at`` counts in, its own one first."""
    block = lambda us: _block(keys, us, split, REACH_BLOCK_DAYS)
    return F.sequence(block(F.col(_AT)), block(F.col(_AT) + F.lit(days * MICROS_PER_DAY)))


def _window_totals(rows: DataFrame, keys: list[str], names: list[str], days: int, split: bool) -> DataFrame:
    """The rows that ask, with what has come and not yet gone at their time.

    A block has all values that its windows reach, so nothing is carried between blocks. Only after the
    shuffle is each value doubled: it is added at its time, and taken off just after it has left the last window.
    """
    comes = F.col("_comes")
    placed = rows.repartition(*keys, _BLOCK).select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("_comes"))
    moves = placed.withColumns(
        {
            _AT: F.when(comes, F.col(_AT)).otherwise(F.col(_AT) + F.lit(days * MICROS_PER_DAY + 1)),
            _ASKED: comes & F.col(_ASKED),
            **{f"_v_{n}": F.when(comes, F.col(f"_v_{n}")).otherwise(-F.col(f"_v_{n}")) for n in names},
        }
    )
    within = Window.partitionBy(*keys, _BLOCK).orderBy(_AT).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return moves.select("*", *[F.sum(f"_v_{n}").over(within).alias(n) for n in names]).where(_ASKED)


def range_totals(
    queries: DataFrame,
    values: DataFrame,
    keys: list[str],
    days: int,
    sums: dict[str, Column],
    q_ts: str = "ts",
    v_ts: str = "ts",
    split: bool = True,
) -> DataFrame:
    """For each query row, totals of ``values`` rows with the same keys in ``[t - days, t]``.

    ``sums`` maps output names to numeric expressions over ``values``. Every
    value row at exactly ``t - days`` or at ``t`` counts (range-frame peers).
    Returns all query columns plus one column per sum (0 when none).
    """
    found = values.select(*keys, F.unix_micros(F.col(v_ts)).alias(_AT), *[F.coalesce(e, F.lit(0)).alias(f"_v_{n}") for n, e in sums.items()], F.lit(False).alias(_ASKED))
    found = found.select("*", F.explode_outer(_reached(keys, days, split)).alias(_BLOCK))
    asked = queries.select("*", F.unix_micros(F.col(q_ts)).alias(_AT), *[F.lit(0).alias(f"_v_{n}") for n in sums], F.lit(True).alias(_ASKED))
    asked = asked.withColumn(_BLOCK, _block(keys, F.col(_AT), split, REACH_BLOCK_DAYS))
    out = _window_totals(asked.unionByName(found, allowMissingColumns=True), keys, list(sums), days, split)
    return out.select(*queries.columns, *sums)


def range_totals_self(rows: DataFrame, keys: list[str], days: int, sums: dict[str, Column], ts: str = "ts", split: bool = True) -> DataFrame:
    """``range_totals`` where every row is both a query and a value."""
    values = rows.select("*", F.unix_micros(F.col(ts)).alias(_AT), *[F.coalesce(e, F.lit(0)).alias(f"_v_{n}") for n, e in sums.items()])
    values = values.select("*", F.posexplode_outer(_reached(keys, days, split)).alias("_copy", _BLOCK))
    own = F.coalesce(F.col("_copy"), F.lit(0)) == 0
    # Only the row in its own block asks; its copy in the next one is a bare value.
    kept = {c: F.when(own, F.col(c)) for c in rows.columns if c not in keys}
    out = _window_totals(values.withColumns({**kept, _ASKED: own}), keys, list(sums), days, split)
    return out.select(*rows.columns, *sums)


def running_totals(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    sums: dict[str, Column],
    block: Column | None = None,
    split: bool = True,
) -> DataFrame:
    """Running sums per key over a total order, the current row included.

    ``order`` lists the ordering columns (first a timestamp or position, then
    tie-breakers). ``block`` must never decrease along that order; it defaults
    to blocks of days of the first order column.
    """
    if block is None:
        block = _block(keys, F.unix_micros(F.col(order[0])), split)
    within = Window.partitionBy(*keys, _BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = rows.select("*", block.alias(_BLOCK), *[e.alias(f"_v_{n}") for n, e in sums.items()])
    return _carried(base, keys, list(sums), within, split).select(*rows.columns, *sums)


def latest_before(
    queries: DataFrame,
    events: DataFrame,
    keys: list[str],
    payload: dict[str, Column],
    q_ts: str = "ts",
    e_ts: str = "ts",
    e_tiebreak: str = "id",
    strict: bool = False,
    rank: str | None = None,
    split: bool = True,
) -> DataFrame:
    """As-of join: each query row gets the latest event at or before its time.

    Among events at the same time the greatest ``e_tiebreak`` wins. With
    ``strict`` only events strictly before the query count. With ``rank``
    (a numeric event column) the chosen event is the one with the greatest
    rank among all events at or before the query, instead of the latest one.
    ``payload`` maps output names to expressions over ``events``; they are
    null when no event precedes the query. Returns all query columns plus
    the payload columns.
    """
    us, tie = F.unix_micros(F.col(e_ts)), F.col(e_tiebreak).cast("string")
    place = F.struct(*([F.col(rank).cast("double").alias("rank")] if rank else []), us.alias("at"), tie.alias("tie"))
    found = events.select(
        *keys,
        us.alias(_AT),
        F.lit(2 if strict else 0).alias("_turn"),
        F.struct(place.alias("place"), *[e.alias(n) for n, e in payload.items()]).alias("_event"),
    )
    asked = queries.select("*", F.unix_micros(F.col(q_ts)).alias(_AT), F.lit(1).alias("_turn"), F.lit(True).alias(_ASKED))
    rows = asked.unionByName(found, allowMissingColumns=True).withColumn(_BLOCK, _block(keys, F.col(_AT), split))
    best = F.max_by("_event", "_event.place") if rank else F.last("_event", ignorenulls=True)
    within = Window.partitionBy(*keys, _BLOCK).orderBy(_AT, "_turn", "_event.place.tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = rows.select(*queries.columns, _BLOCK, _ASKED, best.over(within).alias("_found")).where(_ASKED)
    if split:
        blocks = rows.groupBy(*keys, _BLOCK).agg(F.max_by("_event", "_event.place").alias("_event"))
        earlier = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
        out = out.join(blocks.select(*keys, _BLOCK, best.over(earlier).alias("_before")), [*keys, _BLOCK], "left")
        before = F.col("_before")
        if rank:
            before = F.when(F.col("_found").isNull() | (F.col("_before.place") > F.col("_found.place")), before)
            out = out.withColumn("_found", F.coalesce(before, "_found"))
        else:
            out = out.withColumn("_found", F.coalesce("_found", before))
    return out.select(*queries.columns, *[F.col(f"_found.{n}").alias(n) for n in payload])


def sliding_state(state: DataFrame, asked: DataFrame, keys: list[str], figures: dict[str, tuple[str, str]]) -> DataFrame:
    """Figures of daily ``state`` up to each asked day: ``keys``, ``as_of`` and one column per figure.

    ``state`` has one row per key and ``day``, ``asked`` distinct keys and ``as_of``.
    A figure is an aggregate over state columns and how far back it reaches, as
    in ``{"n": ("sum(n)", "'12' MONTH")}``; the first and the last day count. It
    is null where no day is in reach.
    """
    over = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY day RANGE BETWEEN INTERVAL {{}} PRECEDING AND CURRENT ROW)"
    probes = asked.select(*keys, F.col("as_of").alias("day"), F.lit(True).alias("_asked"))
    rows = state.unionByName(probes, allowMissingColumns=True)
    out = rows.select(*keys, F.col("day").alias("as_of"), "_asked", *[F.expr(f"{total} {over.format(back)}").alias(n) for n, (total, back) in figures.items()])
    return out.where("_asked").drop("_asked")

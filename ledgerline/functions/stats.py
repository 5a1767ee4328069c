"""Statistics built from mergeable parts.

Daily state stores ``n``, ``sum`` and ``sum_sq`` as exact decimals, so any
window is a plain sum of days. The population deviation is taken from the
exact decimal ``n * sum_sq - sum^2`` and only then turned into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(25,2)"
AMOUNT = "decimal(15,2)"
SUM_SQ = "decimal(38,4)"


def c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def pop_std(n, s, sq) -> Column:
    """Population standard deviation from count, sum and sum of squares."""
    n_, s_, sq_ = c(n), c(s), c(sq)
    num = n_.cast("decimal(20,0)") * sq_ - s_ * s_
    return F.when(n_ > 0, F.sqrt(F.greatest(num.cast("double"), F.lit(0.0))) / n_.cast("double"))


def pop_std_round2_sql(n: str, s: str, sq: str) -> str:
    """SQL text of ``pop_std_round2`` over column names or SQL expressions."""
    nd = f"CAST({n} AS DECIMAL(20,0))"
    m = f"CAST({nd} * CAST({sq} * 10000 AS DECIMAL(38,0)) - CAST({s} * 100 AS DECIMAL(38,0)) * CAST({s} * 100 AS DECIMAL(38,0)) AS DECIMAL(38,0))"
    k = f"CAST(FLOOR(SQRT(GREATEST(CAST({m} AS DOUBLE), 0D)) / CAST({n} AS DOUBLE)) AS DECIMAL(38,0))"
    lhs = f"((2 * {k} + 1) * (2 * {k} + 1) * {nd} * {nd})"
    rhs = f"(4 * {m})"
    up = f"(CASE WHEN {lhs} < {rhs} THEN {k} + 1 WHEN {lhs} > {rhs} THEN {k} WHEN pmod({k}, 2) = 0 THEN {k} ELSE {k} + 1 END)"
    return f"(CASE WHEN {n} > 0 THEN CAST({up} AS DOUBLE) / 100D END)"


def pop_std_round2(n: str, s: str, sq: str) -> Column:
    """Population deviation rounded half-even to 2 places, exact at ties.

    In cents the deviation is ``sqrt(m) / n`` with the exact integer
    ``m = n * sum(c^2) - sum(c)^2``. The double estimate picks the candidate
    cent ``k``; the midpoint ``k + 1/2`` is then compared exactly with
    ``(2k + 1)^2 * n^2`` against ``4m``, so a deviation of exactly 8.025 rounds
    to 8.02 whatever the binary rounding of the square root. Arguments are
    column names (or SQL expressions).
    """
    return F.expr(pop_std_round2_sql(n, s, sq))


def mean_money(n, s) -> Column:
    """Exact decimal mean rounded half-even to cents; null when n is 0."""
    n_, s_ = c(n), c(s)
    return F.when(n_ > 0, F.bround(s_ / n_, 2).cast(MONEY))


def mean_double(n, s) -> Column:
    n_, s_ = c(n), c(s)
    return F.when(n_ > 0, (s_ / n_).cast("double"))


def ls_slope_sql(values: list[str]) -> str:
    """SQL text of the least-squares slope of values against x = 0..n-1, half-even to 2 places.

    With integer weights ``w = 2x - (n - 1)`` the slope is
    ``2 * sum(w * y) / sum(w^2)``; the numerator is an exact decimal, so the
    rounding sees the true value. 0.0 when there are fewer than two values.
    """
    n = len(values)
    if n < 2:
        return "0D"
    weights = [2 * i - (n - 1) for i in range(n)]
    denom = sum(w * w for w in weights)
    num = " + ".join(f"CAST({y} AS DECIMAL(25,2)) * ({w})" for w, y in zip(weights, values))
    return f"CAST(bround(CAST(({num}) * 2 AS DECIMAL(38,2)) / {denom}, 2) AS DOUBLE)"


def whole_quotient(part: Column, whole: Column) -> Column:
    """``floor(part / whole)`` of money amounts for a positive ``whole``, computed in whole cents."""
    a, b = ((c * 100).cast("decimal(38,0)") for c in (part, whole))
    return F.call_function("div", a - F.pmod(a, b), b)

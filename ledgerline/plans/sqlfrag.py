"""DuckDB expression builders for the reference statements of the jobs.

DuckDB divides decimals in binary floating point, so exact half-even
rounding of a mean or a deviation is spelled out in integer cents here.
"""

from __future__ import annotations


def cents(amount: str) -> str:
    return f"CAST(round(({amount}) * 100) AS HUGEINT)"


def round_div2(sum_cents: str, n: str) -> str:
    """Half-even ``sum/n`` to 2 places for an integer-cents sum, as DECIMAL(25,2)."""
    c, d = f"({sum_cents})", f"CAST({n} AS HUGEINT)"
    q = f"(({c} - ((({c} % {d}) + {d}) % {d})) // {d})"
    r = f"({c} - {q} * {d})"
    up = f"(CASE WHEN 2 * {r} > {d} THEN 1 WHEN 2 * {r} < {d} THEN 0 WHEN {q} % 2 = 0 THEN 0 ELSE 1 END)"
    return f"CAST(CAST({q} + {up} AS DECIMAL(30,0)) * 0.01 AS DECIMAL(25,2))"


def std2(n: str, sum_cents: str, sumsq_cents: str) -> str:
    """Half-even population deviation to 2 places from integer-cents sums, as DOUBLE."""
    d = f"CAST({n} AS HUGEINT)"
    m = f"({d} * ({sumsq_cents}) - ({sum_cents}) * ({sum_cents}))"
    k = f"CAST(floor(sqrt(CAST({m} AS DOUBLE)) / {d}) AS HUGEINT)"
    lhs = f"((2 * {k} + 1) * (2 * {k} + 1) * {d} * {d})"
    rhs = f"(4 * {m})"
    up = f"(CASE WHEN {lhs} < {rhs} THEN {k} + 1 WHEN {lhs} > {rhs} THEN {k} WHEN {k} % 2 = 0 THEN {k} ELSE {k} + 1 END)"
    return f"(CASE WHEN {d} > 0 THEN CAST({up} AS DOUBLE) / 100.0 END)"


def agg_mean2(amount: str = "amount", filt: str | None = None) -> str:
    f = f" FILTER (WHERE {filt})" if filt else ""
    return round_div2(f"SUM({cents(amount)}){f}", f"NULLIF(COUNT(*){f}, 0)")


def agg_std2(amount: str = "amount", filt: str | None = None) -> str:
    f = f" FILTER (WHERE {filt})" if filt else ""
    c = cents(amount)
    return std2(f"COUNT(*){f}", f"SUM({c}){f}", f"SUM({c} * {c}){f}")

"""Incremental baseline refresh: recompute only customers whose transactions changed.

Changed customers are those with a transaction change (create, update or
snapshot read) first ingested in ``(previous_at, refresh_at]``. Their history
is the exported transactions plus every such change ingested up to
``refresh_at`` (an update is counted again, a delete is never subtracted),
restricted to the changed customers with a semi-join before any aggregation,
so the work grows with the changed customers, not with the whole bank.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.config import DEFAULTS, Settings
from ledgerline.functions.dates import ts_lit
from ledgerline.operators import baselines as bl
from ledgerline.operators import rollups
from ledgerline.sources import changes as ch


def transaction_changes(changes: DataFrame) -> DataFrame:
    """Changes that carry a transaction: creates, updates and snapshot reads."""
    return ch.table_changes(changes, "transactions").filter(F.col("op").isin("c", "u", "r"))


def changed_ids(tx_changes: DataFrame, previous_at: dt.datetime, refresh_at: dt.datetime) -> DataFrame:
    win = (F.col("ingested_at") > ts_lit(previous_at)) & (F.col("ingested_at") <= ts_lit(refresh_at))
    return tx_changes.filter(win & F.col("customer_id").isNotNull()).select("customer_id").distinct()


def refresh_changed(
    history: DataFrame,
    changes: DataFrame,
    previous_at: dt.datetime,
    refresh_at: dt.datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    tx = transaction_changes(changes)
    ids = changed_ids(tx, previous_at, refresh_at)
    cols = ["customer_id", "amount", "channel", "transaction_date"]
    arrived = tx.filter(F.col("ingested_at") <= ts_lit(refresh_at)).select(*cols)
    rows = history.select(*cols).unionByName(arrived).join(ids, "customer_id", "left_semi")
    as_of = refresh_at.astimezone(dt.timezone.utc).date()
    figs = bl.baseline_figures(rollups.daily_state(rows, settings), as_of, settings)
    return figs.join(ids, "customer_id", "inner").select(
        "customer_id",
        F.lit(as_of).alias("computed_at"),
        "is_cold_start",
        "w30_sum",
        "w30_count",
        "w90_min",
        "w365_count",
        F.col("m90_slope").alias("w90_monthly_slope"),
        F.col("m180_slope").alias("w180_monthly_slope"),
        F.col("income_30d").alias("monthly_income"),
    )

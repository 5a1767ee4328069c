"""A profile follows each change of its customer's cards, payments and app use, across restarts."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.session import work_dir
from ledgerline.sources import changes as ch
from ledgerline.streaming import live_profile as LP


def test_a_card_change_alters_the_next_profile(spark, sf0001):
    """Messages made up for the test: a card's use rises, a payment is booked, and the card is deleted."""
    path = work_dir(spark, "test-profile")
    for name in ("bank_customers", "accounts", "cards", "loans", "crm_profiles", "bank_transactions", "app_events"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{path}/data/{name}.parquet")
    cards = spark.read.parquet(f"{sf0001}/cards.parquet").where("card_type = 'credit' and status = 'active' and plafond_limit > 0")
    card = cards.select("card_id", "customer_id", "account_id", F.col("plafond_limit").cast("double").alias("limit")).orderBy("card_id").first()
    lsn = iter(range(10**9, 10**9 + 99))

    def send(table: str, key: dict, op: str, after: dict | None) -> None:
        """Append one message and run the stream on from its checkpoint."""
        at = next(lsn)
        value = {"op": op, "before": key, "after": after, "source": {"table": table, "lsn": at}, "ts_ms": 1_750_000_000_000}
        row = (f"cbs.core.{table}", 0, at, json.dumps(key), json.dumps(value), dt.datetime(2025, 6, 15))
        spark.createDataFrame([row], ch.CHANGE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/data/change_log.parquet")
        LP.run_profiles(spark, f"{path}/data", f"{path}/out", f"{path}/checkpoint")

    def profile() -> dict:
        return LP.read_profiles(spark, f"{path}/data", f"{path}/out").where(F.col("customer_id") == card["customer_id"]).first().asDict()

    key = {"card_id": card["card_id"]}
    owned = key | {"customer_id": card["customer_id"], "card_type": "credit", "status": "active", "plafond_limit": card["limit"]}
    send("cards", key, "u", owned | {"plafond_used": 3 * card["limit"]})
    first = profile()
    assert first["max_card_usage"] == 3.0
    payment = {"transaction_id": "made-up", "account_id": card["account_id"], "customer_id": card["customer_id"], "amount": -12.5, "transaction_date": "2025-06-28T10:00:00Z"}
    send("transactions", {"transaction_id": "made-up"}, "c", payment)
    second = profile()
    assert (second["balance"] - first["balance"], second["spend_7d"] - first["spend_7d"]) == (Decimal("-12.5"), Decimal("12.5"))
    assert second["tx_count_30d"] == first["tx_count_30d"] + 1 and second["max_card_usage"] == 3.0
    send("cards", key, "d", None)
    assert profile()["max_card_usage"] != 3.0


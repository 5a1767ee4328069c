"""A small invented bank, written as Parquet tables in a temporary folder.

Every customer, card, loan, app event and amount here is made up for the
tests. Ages are days before the baseline date 2025-05-31 (at 12:00 UTC);
triggers arrive through the change log on 2025-06-01.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

AS_OF = dt.datetime(2025, 5, 31, 12, 0, tzinfo=dt.timezone.utc)
TRIGGER_AT = dt.datetime(2025, 6, 1, 12, 0, tzinfo=dt.timezone.utc)
TABLES = ("bank_customers", "accounts", "cards", "bank_transactions", "loans", "crm_profiles", "app_events", "market_data", "change_log")


def at_age(age: float, seconds: float = 0) -> dt.datetime:
    return AS_OF - dt.timedelta(days=age) + dt.timedelta(seconds=seconds)


class Bank:
    def __init__(self, schema_dir: str):
        self.schemas = {t: pq.read_schema(os.path.join(schema_dir, f"{t}.parquet")) for t in TABLES}
        self.rows: dict[str, list[dict]] = {t: [] for t in TABLES}
        self.lsn = 1000
        self.offset = 0

    def _id(self, prefix: str) -> str:
        return f"{prefix}-{uuid.uuid4()}"

    def customer(self, segment: str = "retail", streak: int = 0, session_mean: int = 300, has_mortgage: bool = False, has_investments: bool = False) -> str:
        cid = self._id("c")
        self.rows["bank_customers"].append(
            dict(
                customer_id=cid, first_name="Ada", last_name="Test", birth_date=dt.date(1980, 1, 1), birth_place="Nowhere",
                tax_code=cid[-16:], segment=segment, pattern_type="ordinary", pattern_trigger_date=None, active_pattern="ordinary",
                risk_class="low", clv_score=Decimal("1.00"), relationship_mgr=None, onboarding_date=dt.date(2020, 1, 1),
                is_active=True, created_at=dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc),
            )
        )
        self.rows["accounts"].append(
            dict(
                account_id=self._id("a"), customer_id=cid, account_type="checking", iban="IT" + cid[-20:], currency="EUR",
                current_balance=Decimal("1000.00"), opened_date=dt.date(2020, 1, 1), status="active",
                overdraft_limit=Decimal("0.00"), updated_at=dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc),
            )
        )
        self.rows["crm_profiles"].append(
            dict(
                profile_id=self._id("p"), customer_id=cid, segment=segment, products_held=["current_account"],
                has_mortgage=has_mortgage, has_investments=has_investments, clv_score=Decimal("1.00"),
                churn_risk_score=Decimal("0.100"), relationship_mgr=None, last_contact_date=None, preferred_channel="app",
                push_opt_in=True, avg_session_duration_30d=session_mean, push_ignore_streak=streak, days_since_last_contact=10,
                product_usage_score=Decimal("0.500"), updated_at=dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc),
            )
        )
        return cid

    def account_of(self, cid: str) -> str:
        return next(a["account_id"] for a in self.rows["accounts"] if a["customer_id"] == cid)

    def tx(self, cid: str, age: float, amount: str, category: str = "grocery", channel: str = "pos", counterpart: str | None = None, seconds: float = 0) -> str:
        tid = self._id("t")
        ts = at_age(age, seconds)
        self.rows["bank_transactions"].append(
            dict(
                transaction_id=tid, account_id=self.account_of(cid), customer_id=cid, amount=Decimal(amount), currency="EUR",
                merchant_category=category, channel=channel, counterpart=counterpart, card_id=None, transaction_date=ts,
                value_date=ts.date(), description=None, is_recurring=False, pattern_phase=None,
            )
        )
        return tid

    def card(self, cid: str, limit: str, used: str, card_type: str = "credit", status: str = "active") -> str:
        card_id = self._id("k")
        self.rows["cards"].append(
            dict(
                card_id=card_id, customer_id=cid, account_id=self.account_of(cid), card_type=card_type,
                card_number=card_id[-16:], plafond_limit=Decimal(limit), plafond_used=Decimal(used), billing_cycle_day=1,
                status=status, issued_date=dt.date(2022, 1, 1), expiry_date=None, updated_at=dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc),
            )
        )
        return card_id

    def loan(self, cid: str, usage: str, dpd: int, loan_type: str = "credit_line", status: str = "active") -> str:
        lid = self._id("l")
        self.rows["loans"].append(
            dict(
                loan_id=lid, customer_id=cid, loan_type=loan_type, principal_amount=Decimal("10000.00"),
                outstanding_balance=Decimal("5000.00"), interest_rate=Decimal("3.000"), start_date=dt.date(2022, 1, 1),
                maturity_date=None, next_due_date=None, days_past_due=dpd, credit_line_usage_pct=Decimal(usage),
                avg_payment_delay_days=0, status=status, collateral_type="none", updated_at=dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc),
            )
        )
        return lid

    def app(self, cid: str, when: dt.datetime, screen: str | None = None, category: str | None = "essential", duration: int = 300, event_type: str = "screen_view") -> str:
        eid = self._id("e")
        self.rows["app_events"].append(
            dict(
                event_id=eid, customer_id=cid, event_type=event_type, screen_name=screen, session_id=self._id("s"),
                session_duration_s=duration, event_timestamp=when, device_type="ios", is_push_opened=None,
                feature_category=category, screens_visited_n=1, is_return_visit=False,
            )
        )
        return eid

    def live_tx(self, cid: str, amount: str, category: str = "grocery", channel: str = "pos", counterpart: str | None = None, when: dt.datetime = TRIGGER_AT) -> str:
        """A transaction created after the export, delivered as a change message."""
        tid = self._id("t")
        self.lsn += 10
        ms = int(when.timestamp() * 1000)
        after = dict(
            transaction_id=tid, account_id=self.account_of(cid), customer_id=cid, amount=float(amount), currency="EUR",
            merchant_category=category, channel=channel, counterpart=counterpart, card_id=None,
            transaction_date=when.strftime("%Y-%m-%dT%H:%M:%S.%fZ"), value_date=(when.date() - dt.date(1970, 1, 1)).days,
            description=None, is_recurring=False, pattern_phase=None,
        )
        env = dict(before=None, after=after, source=dict(connector="postgresql", db="bank", schema="core", table="transactions", txId=self.lsn, lsn=self.lsn, ts_ms=ms), op="c", ts_ms=ms)
        self.offset += 1
        self.rows["change_log"].append(
            dict(
                topic="cbs.core.transactions", kafka_partition=0, kafka_offset=self.offset, msg_key=json.dumps({"transaction_id": tid}),
                msg_value=json.dumps(env), kafka_ts=when + dt.timedelta(seconds=1),
            )
        )
        return tid

    def write(self, folder: str) -> str:
        os.makedirs(folder, exist_ok=True)
        if not self.rows["market_data"]:
            self.rows["market_data"].append(
                dict(record_id="m-1", data_type="irs_curve", metric_name="irs_10y", value=Decimal("2.50000"), previous_value=None,
                     recorded_at=dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), source="test")
            )
        for t in TABLES:
            table = pa.Table.from_pylist(self.rows[t], schema=self.schemas[t])
            pq.write_table(table, os.path.join(folder, f"{t}.parquet"))
        return folder

"""Parameters of the pipeline, kept together in one object.

Thresholds, windows and retention periods live here so that jobs, tests and
streaming queries read the same values.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Settings:
    # Baselines are computed as of the end of this day (UTC).
    as_of: dt.date = dt.date(2025, 5, 31)
    # A customer with fewer retained transactions than this is "cold".
    cold_start_threshold: int = 5
    # Daily state is kept for this many calendar months.
    retention_months: int = 15
    # The raw transaction log is kept for this many days.
    raw_log_retention_days: int = 14
    # Counterpart profiles cover this many calendar months.
    counterpart_months: int = 12
    # Key of the HMAC-SHA256 tokens that replace personal identifiers.
    secret: str = "test-secret"
    # Interval join bounds, in seconds, around a transaction.
    join_before_s: int = 5
    join_after_s: int = 5
    # A wire is "from the app" when an app event precedes it by at most this.
    app_origin_s: int = 30
    # Categories never scored by the category rules.
    excluded_categories: tuple[str, ...] = (
        "internal_transfer",
        "salary_income",
        "b2b_transfer",
        "investment",
    )
    # Channels whose inflows count as income.
    income_channels: tuple[str, ...] = ("wire", "instant")
    # Channels on which a recurring payment counts as a subscription.
    subscription_channels: tuple[str, ...] = ("sepa_dd", "wire", "instant")
    # Rule thresholds.
    amount_shift_high: float = 1.20
    amount_shift_low: float = 0.80
    amount_shift_min_n: int = 6
    category_increase_ratio: float = 1.20
    category_increase_min_n: int = 3
    category_income_share: float = 0.30
    new_subscription_days: int = 180
    subscription_rise_ratio: float = 1.15
    card_usage_ratio: float = 0.80
    card_exhaustion_days: float = 4.0
    unusual_expense_ratio: float = 1.5
    credit_line_usage_pct: float = 70.0
    six_month_slope_ratio: float = 0.10
    three_month_slope_ratio: float = 0.08
    trend_deviation_ratio: float = 0.70
    six_month_max_deviations: int = 3
    three_month_max_deviations: int = 1
    push_streak_min: int = 3
    session_drop_min: float = 0.30
    wire_min_count: int = 3
    wire_app_share_pct: int = 80
    # Time zone of the business day; timestamps are UTC and days are UTC days by default.
    tz: str = "UTC"
    extra: dict = field(default_factory=dict)

    def with_(self, **kwargs) -> "Settings":
        return replace(self, **kwargs)


DEFAULTS = Settings()

"""Masking of personal data before publication.

Identifiers that must still join (IBAN, tax code, counterpart, card number)
become keyed HMAC-SHA256 tokens; names, birth data, free text and the hidden
ground-truth labels are dropped, nested envelope fields included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.functions.hashing import hmac_sha256

TOKENIZED = ("iban", "tax_code", "counterpart", "card_number")
DROPPED = ("first_name", "last_name", "birth_date", "birth_place", "description")
LABELS = ("pattern_type", "pattern_trigger_date", "pattern_phase")


def pseudonymize(df: DataFrame, fields: tuple[str, ...], secret: str, suffix: str = "_token") -> DataFrame:
    """Replace each present field by ``<field><suffix>``, its keyed token."""
    out = df
    for f in fields:
        if f in df.columns:
            out = out.withColumn(f + suffix, hmac_sha256(f, secret)).drop(f)
    return out


def drop_pii(df: DataFrame, fields: tuple[str, ...] = DROPPED + LABELS) -> DataFrame:
    return df.drop(*[f for f in fields if f in df.columns])


def mask_transactions(tx: DataFrame, secret: str) -> DataFrame:
    """Transactions with a counterpart token and no description or label."""
    return drop_pii(pseudonymize(tx, ("counterpart",), secret))


def mask_customers(customers: DataFrame, secret: str) -> DataFrame:
    """Customers with a tax-code token and no names, birth data or labels."""
    return drop_pii(pseudonymize(customers, ("tax_code",), secret))

"""Keyed HMAC-SHA256 tokens that replace personal identifiers.

Spark has no HMAC function, so the token is written with ``sha2`` following
RFC 2104: ``H((K ^ opad) || H((K ^ ipad) || m))`` with the key padded to the
64-byte block (hashed first when longer). The result is the lowercase hex
digest, identical to Python's ``hmac.new(key, msg, sha256).hexdigest()``.
Equal inputs give equal tokens, so masked columns still join; null stays null.

The pads are derived from the secret and appear as literals in query plans.
Where plans are logged, ``hmac_sha256_udf`` computes the same token inside a
vectorised pandas UDF instead.
"""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BLOCK = 64


def _pads(secret: str) -> tuple[bytes, bytes]:
    key = secret.encode("utf-8")
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\x00")
    ipad = bytes(b ^ 0x36 for b in key)
    opad = bytes(b ^ 0x5C for b in key)
    return ipad, opad


def hmac_sha256(value, secret: str) -> Column:
    """Lowercase hex HMAC-SHA256 of the UTF-8 bytes of a string column."""
    v = F.col(value) if isinstance(value, str) else value
    ipad, opad = _pads(secret)
    msg = F.encode(v, "UTF-8")
    inner = F.unhex(F.sha2(F.concat(F.lit(bytearray(ipad)), msg), 256))
    return F.sha2(F.concat(F.lit(bytearray(opad)), inner), 256)


def hmac_sha256_udf(value, secret: str) -> Column:
    """The same token computed in a pandas UDF, keeping the key out of plans."""
    key = secret.encode("utf-8")

    @F.pandas_udf(T.StringType())
    def _token(s: pd.Series) -> pd.Series:
        return s.map(
            lambda x: None if x is None else hmac.new(key, x.encode("utf-8"), hashlib.sha256).hexdigest()
        )

    v = F.col(value) if isinstance(value, str) else value
    return _token(v)


def hmac_hex(value: str | None, secret: str) -> str | None:
    """Plain-Python token, for building expected values in tests."""
    if value is None:
        return None
    return hmac.new(secret.encode("utf-8"), value.encode("utf-8"), hashlib.sha256).hexdigest()

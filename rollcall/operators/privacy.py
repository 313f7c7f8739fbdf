"""Copies of the tables without personal details."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.schema import Tables

#: Columns whose values identify a person or may hold free text about one.
PERSONAL: dict[str, list[str]] = {
    "members": ["full_name_en", "full_name_ar", "phone", "email", "birth_date", "notes"],
    "org_events": ["notes"],
    "event_sessions": ["notes"],
    "attendance": ["notes"],
    "surveys": ["full_name", "phone", "birth_date", "interest_reason", "learn_most", "raw_answers"],
    "survey_forms": ["source_link", "source_notes"],
    "admins": ["username", "password_hash", "full_name"],
}

#: Bytes that SHA-256 works on at a time; HMAC pads its key to as many.
_BLOCK = 64


def token(column: str, key: bytes) -> Column:
    """The HMAC-SHA256 of a text column under ``key`` (up to 64 bytes) in hexadecimal; NULL and '' stay."""
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in key.ljust(_BLOCK, b"\0"))) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(column, "UTF-8")), 256))), 256)
    return F.when(F.col(column) != "", digest).otherwise(F.col(column)).alias(column)


def anonymous(t: Tables, secret: str) -> Tables:
    """The tables with a token in place of every personal value; ids, links and other columns stay.

    Within a column equal values get equal tokens. Each column has a key of its own, so tokens of
    different columns never match. The keys, though not the secret, appear in Spark's query plans:
    keep event logs of this job as private as the secret.
    """
    if not secret:
        raise ValueError("the secret is empty, so anyone could work out the tokens")
    hidden = {}
    for table, columns in PERSONAL.items():
        keys = {c: hmac.digest(secret.encode(), f"{table}.{c}".encode(), hashlib.sha256) for c in columns}
        df = t.get(table)
        hidden[table] = df.select([token(c, keys[c]) if c in keys else F.col(c) for c in df.columns])
    return t.with_tables(**hidden)

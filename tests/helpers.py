"""Comparison helpers: results as multisets of normalised rows."""

from __future__ import annotations

import collections
import datetime
import decimal
import json


def norm(value):
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 9)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value).hex()
    return value


def rows(df) -> collections.Counter:
    return collections.Counter(tuple(norm(v) for v in r) for r in df.collect())


def duck_rows(rel) -> collections.Counter:
    return collections.Counter(tuple(norm(v) for v in r) for r in rel.fetchall())


def as_json(text):
    return None if text is None else json.loads(text)

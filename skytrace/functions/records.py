"""Encoding state rows as keyed JSON messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Written when a message has no aircraft address, as the producer's str(None).
MISSING_KEY = "None"


def encode_record(fields: list[tuple[str, Column]]) -> Column:
    """Compact JSON object with the fields in order and nulls written out.

    NaN doubles are written as null, so every message is valid JSON.
    """
    return F.to_json(F.struct(*[c.alias(n) for n, c in fields]), {"ignoreNullFields": "false"})


def json_safe(c: Column, dtype: T.DataType) -> Column:
    """A column ready for JSON: NaN doubles become null."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def message_key(c: Column | str) -> Column:
    """The aircraft address as the message key; null becomes ``None``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(MISSING_KEY))

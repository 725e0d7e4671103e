"""Surrogate and content keys built from SHA-256."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(*parts: Column, sep: str = "_") -> Column:
    """Lower-case hex SHA-256 of the parts joined by ``sep``; null when any part is null."""
    return F.sha2(F.concat(*[p if i == 0 else F.concat(F.lit(sep), p) for i, p in enumerate(parts)]), 256)


def content_key(*parts: Column, sep: str = " ") -> Column:
    """Standard base64 of SHA-256 of the non-null parts joined by ``sep``; null if all are null."""
    joined = F.concat_ws(sep, *parts)
    any_part = F.coalesce(*[p.cast("string") for p in parts]).isNotNull()
    return F.when(any_part, F.base64(F.unhex(F.sha2(joined, 256))))

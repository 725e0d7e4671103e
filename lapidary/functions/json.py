"""JSON validation and repair of landed documents."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _is_object(text) -> bool:
    if text is None:
        return False
    try:
        value = json.loads(text, parse_constant=_reject_constant, object_pairs_hook=lambda pairs: dict(pairs))
    except (ValueError, RecursionError):
        return False
    return isinstance(value, dict)


@F.pandas_udf(T.BooleanType())
def is_json_object(texts: pd.Series) -> pd.Series:
    """True when the whole text is one valid RFC 8259 JSON object (no trailing data, no NaN)."""
    return texts.map(_is_object).astype(bool)


def repair_python_literal(col: Column) -> Column:
    """Python-literal text to JSON: single to double quotes, None/True/False to null/true/false."""
    s = F.replace(col, F.lit("'"), F.lit('"'))
    s = F.regexp_replace(s, r"\bNone\b", "null")
    s = F.regexp_replace(s, r"\bTrue\b", "true")
    return F.regexp_replace(s, r"\bFalse\b", "false")


def json_array_elements(col: Column) -> Column:
    """A JSON array to an array of the raw JSON text of its elements."""
    return F.from_json(col, "array<string>")

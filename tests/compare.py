"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import importlib
import math
import os

import duckdb

PLAN_MODULES = ["lapidary.plans." + m for m in ["accounts", "claims", "clickstream", "exposure", "feeds", "firms", "marketing", "operations",
                                                "policy", "privacy", "responses", "scoring", "storage", "warehouse"]] + [
    "lapidary.streaming.accounts", "lapidary.streaming.responses"]


def job(name: str):
    """The ``run_<name>`` job of the plans package."""
    for m in PLAN_MODULES:
        try:
            mod = importlib.import_module(m)
        except ModuleNotFoundError:
            continue
        fn = getattr(mod, f"run_{name}", None)
        if fn is not None:
            return fn
    raise LookupError(name)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_cols, spark_rows, ref_cols, ref_rows):
    assert list(spark_cols) == list(ref_cols), f"columns differ: {spark_cols} vs {ref_cols}"
    a, b = normalized(spark_rows), normalized(ref_rows)
    assert len(a) == len(b), f"row count {len(a)} vs reference {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"

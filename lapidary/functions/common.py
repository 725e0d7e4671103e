"""General-purpose column expressions and small DataFrame helpers used across jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Default lower and upper bounds used where a date or timestamp is open.
DEFAULT_MIN_DATE = dt.date(1990, 1, 1)
DEFAULT_MAX_TIMESTAMP = dt.datetime(9999, 12, 31, 23, 59, 59, 999999)


def apply_rules(rules: Sequence[tuple[Column, Column | str]], default=None) -> Column:
    """Ordered rules: the value of the first true condition, else ``default`` (a CASE)."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)


def cast_columns(df: DataFrame, types: Mapping[str, str], on_error: Mapping[str, object] | None = None) -> DataFrame:
    """Cast columns to types; blank text and values that do not cast become null, or the
    per-column fallback in ``on_error``."""
    on_error = on_error or {}
    cols = {}
    for c, t in types.items():
        src = F.col(c)
        if isinstance(df.schema[c].dataType, T.StringType):
            src = F.when(F.trim(src) == "", F.lit(None)).otherwise(F.trim(src))
        cast = src.try_cast(t)
        cols[c] = F.coalesce(cast, F.lit(on_error[c]).cast(t)) if c in on_error else cast
    return df.withColumns(cols)


def conform_columns(df: DataFrame, columns: Sequence[str], fill: str | None = "") -> DataFrame:
    """Keep the configured columns in sorted order, adding missing ones filled with ``fill``."""
    present = set(df.columns)
    return df.select(*[F.col(c) if c in present else F.lit(fill).cast("string").alias(c) for c in sorted(columns)])


def canonicalize(df: DataFrame, col: str, aliases: DataFrame, variant: str = "variant", label: str = "label") -> DataFrame:
    """Replace spelling variants by their label through an alias table; others pass through."""
    a = aliases.select(F.col(variant).alias("_variant"), F.col(label).alias("_label")).dropDuplicates(["_variant"])
    out = df.join(a, df[col] == a["_variant"], "left")
    return out.withColumn(col, F.coalesce(F.col("_label"), F.col(col))).drop("_variant", "_label")


def stamp_lineage(df: DataFrame, land_date: dt.date, run_ts: dt.datetime, extract_ts: dt.datetime | None = None) -> DataFrame:
    """Add extract, land and run stamps as literals (constant-folded by the optimizer)."""
    return df.withColumns({
        "extract_ts": F.lit(extract_ts or run_ts).cast("timestamp"),
        "land_date": F.lit(land_date).cast("date"),
        "run_ts": F.lit(run_ts).cast("timestamp"),
    })


def anti_join(a: DataFrame, b: DataFrame, keys: Sequence[str], null_aware: bool = False) -> DataFrame:
    """Rows of ``a`` without a match in ``b``.

    ``null_aware`` follows SQL ``NOT IN``: when ``b`` holds a null key nothing is
    returned, and rows of ``a`` with a null key are never returned.
    """
    out = a.join(b.select(*keys).distinct(), list(keys), "left_anti")
    if not null_aware:
        return out
    has_null = b.filter(F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()).limit(1).count() > 0
    if has_null:
        return out.limit(0)
    no_null = F.lit(True)
    for k in keys:
        no_null = no_null & F.col(k).isNotNull()
    return out.filter(no_null)


def contains_join(a: DataFrame, b: DataFrame, keys: Sequence[str], text: str, fragment: str, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` kept where ``a.text`` contains ``b.fragment`` (case-insensitive)."""
    cond = [a[k] == b[k] for k in keys]
    residual = F.lower(a[text]).contains(F.lower(b[fragment]))
    joined = a.join(b, [*cond, residual] if cond else residual, how)
    return joined.drop(*[b[k] for k in keys])


def fallback_aggregate(tiers: Sequence[tuple[Column, Column]], agg=F.min) -> Column:
    """First non-null of several filtered aggregates (for example primary, else any)."""
    return F.coalesce(*[agg(F.when(cond, value)) for cond, value in tiers])


def later_of(a: Column, b: Column) -> Column:
    """The later of two dates; the second argument when either is null."""
    return F.when(a.isNull() | b.isNull(), b).when(a > b, a).otherwise(b)


def date_to_key(col: Column) -> Column:
    """Date to an integer ``yyyymmdd`` key."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def key_to_date(col: Column) -> Column:
    """Integer ``yyyymmdd`` key to a date; invalid keys give null."""
    return F.try_to_date(col.cast("string"), "yyyyMMdd")


def to_timestamp_any(col: Column) -> Column:
    """ISO text, epoch seconds or epoch milliseconds to a timestamp (null when none applies)."""
    s = F.trim(col.cast("string"))
    digits = s.rlike(r"^-?\d+$")
    n = s.try_cast("bigint")
    return (
        F.when(digits & (F.abs(n) >= F.lit(100_000_000_000)), F.timestamp_millis(n))
        .when(digits, F.timestamp_seconds(n))
        .otherwise(F.coalesce(F.try_to_timestamp(s), F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))))
    )


def format_duration(seconds: Column) -> Column:
    """Seconds as ``H:MM:SS`` with hours running past 24."""
    s = seconds.cast("bigint")
    return F.format_string("%d:%02d:%02d", F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60)


def register_sql_functions(spark: SparkSession) -> None:
    """Temporary SQL functions for SQL users of the lake: later-of-dates, name and quote cleaners, default bounds."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION later_of_dates(a DATE, b DATE) RETURNS DATE "
              "RETURN CASE WHEN a IS NULL OR b IS NULL THEN b WHEN a > b THEN a ELSE b END")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION clean_column_name(s STRING) RETURNS STRING "
              "RETURN trim('_' FROM regexp_replace(regexp_replace(replace(replace(replace(lower(trim(s)), '#', 'num'), '$', ''), '?', ''), '[^\\\\w]+', '_'), '_+', '_'))")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION strip_quotes(s STRING) RETURNS STRING RETURN trim(regexp_replace(s, '[\\'\"]', ''))")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION default_min_date() RETURNS DATE RETURN DATE '{DEFAULT_MIN_DATE.isoformat()}'")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION default_max_timestamp() RETURNS TIMESTAMP_NTZ "
              f"RETURN TIMESTAMP_NTZ '{DEFAULT_MAX_TIMESTAMP.isoformat(sep=' ')}'")


def full_outer_merge(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows of both sides; shared non-key columns take the left value first."""
    shared = [c for c in a.columns if c in b.columns and c not in keys]
    la, rb = a.alias("_a"), b.alias("_b")
    joined = la.join(rb, [F.col(f"_a.{k}") == F.col(f"_b.{k}") for k in keys], "full")
    return joined.select(
        *[F.coalesce(F.col(f"_a.{k}"), F.col(f"_b.{k}")).alias(k) for k in keys],
        *[F.coalesce(F.col(f"_a.{c}"), F.col(f"_b.{c}")).alias(c) for c in shared],
        *[F.col(f"_a.{c}") for c in a.columns if c not in keys and c not in shared],
        *[F.col(f"_b.{c}") for c in b.columns if c not in keys and c not in shared],
    )


def bundle_json(df: DataFrame, keys: Sequence[str], cols: Sequence[str], order: str | None = None, out: str = "bundle") -> DataFrame:
    """Child rows to one JSON object of parallel arrays per key, nulls kept in place."""
    rows = F.collect_list(F.struct(*([F.col(order)] if order else []), *[F.col(c) for c in cols]))
    g = df.groupBy(*keys).agg(F.array_sort(rows).alias("_rows") if order else rows.alias("_rows"))
    def field(name: str):
        return lambda r: r[name]

    arrays = F.struct(*[F.transform("_rows", field(c)).alias(c) for c in cols])
    return g.select(*keys, F.to_json(arrays, {"ignoreNullFields": "false"}).alias(out))


def pivot_fixed(df: DataFrame, keys: Sequence[str], col: str, values: Sequence, aggs: Sequence[Column]) -> DataFrame:
    """Pivot on a listed set of values (no pass over the data to discover them)."""
    return df.groupBy(*keys).pivot(col, list(values)).agg(*aggs)


def union_all(frames: Sequence[DataFrame], fill: Mapping[str, object] | None = None) -> DataFrame:
    """Stack frames by column name; absent columns read null, or the value given in ``fill``."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.fillna(dict(fill)) if fill else out

"""Relational building blocks shared by the business jobs.

All operators are declarative DataFrame plans: they shuffle only on the keys they
group or join by and leave the physical strategy to Catalyst and adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Upper bound, in rows, for a side that may be broadcast to every executor.
BROADCAST_ROW_LIMIT = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds no more than ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is proven small; else leave it as is."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def drop_copies(df: DataFrame, identity: Sequence[str] | None = None) -> DataFrame:
    """Keep one of each set of exact copies.

    ``identity`` names columns that already identify a copy set (a promise of the
    table); deduplicating on them shuffles far less data than on every column.
    """
    return df.dropDuplicates(list(identity)) if identity else df.dropDuplicates()


def newest_value(df: DataFrame, col: str):
    """The greatest value of a (partition) column: one scalar brought to the driver."""
    return df.agg(F.max(col)).first()[0]


def pin_newest(df: DataFrame, col: str) -> DataFrame:
    """Rows of the newest non-empty partition, as a pushed-down equality filter."""
    newest = newest_value(df, col)
    return df.filter(F.col(col) == F.lit(newest))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], keep_ties: bool = False) -> DataFrame:
    """Rank 1 per key. ``order`` must put the wanted row first (use ``.desc()``).

    ``keep_ties`` keeps every row sharing rank 1 (``RANK``), else exactly one
    (``ROW_NUMBER``; pass a total order for determinism). Spark applies a window
    group limit so only the top row per key survives the sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rank = F.rank() if keep_ties else F.row_number()
    return df.withColumn("_rank", rank.over(w)).filter(F.col("_rank") == 1).drop("_rank")


def top_by_struct(df: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: Sequence[str]) -> DataFrame:
    """One row per key holding ``cols`` of the row that is greatest under ``order``.

    Uses a partial aggregate (``max_by`` on a struct) so hot keys are pre-reduced
    on the map side instead of being sorted whole in one task.
    """
    order_struct = F.struct(*order)
    agg = F.max_by(F.struct(*[F.col(c) for c in cols]), order_struct).alias("_top")
    return df.groupBy(*keys).agg(agg).select(*keys, *[F.col(f"_top.{c}").alias(c) for c in cols])


def month_start(col: Column) -> Column:
    return F.trunc(col, "month")


def month_sequence(start: Column, end: Column) -> Column:
    """Array of first-of-month dates from ``start`` through ``end`` inclusive; empty if ``start`` is later."""
    months = F.sequence(F.least(start, end), end, F.expr("INTERVAL 1 MONTH"))
    return F.when(start <= end, months).otherwise(F.slice(months, 1, 0))


def densify_months(df: DataFrame, keys: Sequence[str], month_col: str, until, measures: Sequence[str]) -> DataFrame:
    """Give every key a row for each month from its first month through ``until``.

    Missing months get zero measures. The explode runs per key after the
    aggregation, so its size is keys x months, never raw rows.
    """
    first = df.groupBy(*keys).agg(F.min(month_col).alias("_first"))
    spine = first.select(*keys, F.explode(month_sequence(F.col("_first"), F.lit(until).cast("date"))).alias(month_col))
    out = spine.join(df, [*keys, month_col], "left")
    zero = {m: F.coalesce(F.col(m), F.lit(0).cast(df.schema[m].dataType)) for m in measures}
    return out.withColumns(zero)


#: Band tables up to this many rows are inlined into the plan as a literal array.
INLINE_BAND_LIMIT = 5_000


def band_lookup(
    df: DataFrame,
    value: Column,
    bands: DataFrame,
    out_cols: Sequence[str],
    low: str = "band_min",
    high: str = "band_max",
    max_bands: int = INLINE_BAND_LIMIT,
) -> DataFrame:
    """Attach the band ``low <= value <= high`` with the lowest ``low`` (null when none).

    A band table of proven small size (at most ``max_bands`` rows, checked first) is
    collected once and inlined as a sorted literal array, so the lookup is a plain
    projection: no join, no shuffle. A larger table becomes an equi-join on value
    buckets cut between the band bounds, deduplicated per input row.
    """
    b = bands.select(F.col(low).cast("double").alias("_lo"), F.col(high).cast("double").alias("_hi"), *out_cols)
    sample = b.limit(max_bands + 1).collect()
    if len(sample) <= max_bands:
        rows = sorted((r for r in sample if r["_lo"] is not None and r["_hi"] is not None), key=lambda r: r["_lo"])
        out_types = {c: b.schema[c].dataType for c in out_cols}
        literal = F.array(*[
            F.struct(F.lit(r["_lo"]).alias("lo"), F.lit(r["_hi"]).alias("hi"), *[F.lit(r[c]).cast(out_types[c]).alias(c) for c in out_cols])
            for r in rows
        ]) if rows else F.array().cast(f"array<struct<lo: double, hi: double, {', '.join(f'`{c}`: {out_types[c].simpleString()}' for c in out_cols)}>>")
        v = value.cast("double")
        hit = F.try_element_at(F.filter(literal, lambda x: (x["lo"] <= v) & (v <= x["hi"])), F.lit(1))
        return df.withColumns({c: hit[c] for c in out_cols})
    v = df.withColumn("_v", value.cast("double")).withColumn("_row", F.monotonically_increasing_id())
    joined = _bucketed_band_join(v, b)
    best = Window.partitionBy("_row").orderBy(F.col("_lo").asc_nulls_last())
    return (
        joined.withColumn("_n", F.row_number().over(best))
        .filter("_n = 1")
        .drop("_n", "_row", "_v", "_lo", "_hi")
    )


def _bucketed_band_join(v: DataFrame, b: DataFrame, n_buckets: int = 4096) -> DataFrame:
    """Range join through equal-width buckets between the global band bounds.

    Each band is copied to the buckets it spans (bounded by ``n_buckets``), each
    value goes to exactly one bucket, and the residual range test keeps exactness.
    """
    lo, hi = b.agg(F.min("_lo"), F.max("_hi")).first()
    width = (float(hi) - float(lo)) / n_buckets or 1.0

    def bucket(c: Column) -> Column:
        return F.least(F.greatest(F.floor((c - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(n_buckets - 1)).cast("int")

    b2 = b.withColumn("_bk", F.explode(F.sequence(bucket(F.col("_lo")), bucket(F.col("_hi")))))
    v2 = v.withColumn("_bk", bucket(F.col("_v")))
    cond = (v2["_bk"] == b2["_bk"]) & (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    return v2.join(b2, cond, "left").drop("_bk")


def round_half_up(col: Column, scale: int) -> Column:
    """SQL rounding: half away from zero (``F.round`` does this; ``F.bround`` is half-even)."""
    return F.round(col, scale)

"""Ordered scans per key that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task. Here the
rows are range-partitioned on (key, order...) instead, so a hot key is split over
several contiguous chunks in sort order. Windows then run per (key, chunk), and a
small per-chunk summary carries the running state across chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapidary.session import ensure_checkpoint_dir


def range_chunks(df: DataFrame, key: str, order: Sequence[Column], n_chunks: int | None = None) -> DataFrame:
    """Tag rows with ``_chunk`` (contiguous range of (key, order)) and ``_pos`` (order within it).

    Range bounds are sampled when the exchange is planned, so the tagged rows are
    materialized once with a reliable checkpoint: every later use (the per-chunk
    windows and the chunk summaries joined back) sees the same chunk ids, also
    after an executor is lost. ``order`` must be a total order within each key.
    Callers select only the columns they need before chunking.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = n_chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, F.col(key), *order)
        .sortWithinPartitions(F.col(key), *order)
        .withColumn("_chunk", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    return tagged.checkpoint()


def _differs(prev: Column, cur: Column) -> Column:
    """A change only when both sides are known and unequal."""
    return F.coalesce(prev.isNotNull() & cur.isNotNull() & (prev != cur), F.lit(False))


def running_change_count(
    df: DataFrame, key: str, order: Sequence[Column], start: Column, change_cols: Sequence[str], out: str
) -> DataFrame:
    """Per key and in ``order``: 1 + number of rows so far that start a new segment.

    A row starts a segment when ``start`` is true or one of ``change_cols`` differs
    from the previous row of the same key (null comparisons are no change).
    """
    c = range_chunks(df.withColumn("_start", F.coalesce(start, F.lit(False))), key, order)
    w = Window.partitionBy(key, "_chunk").orderBy("_pos")
    changed_local = F.lit(False)
    for col in change_cols:
        changed_local = changed_local | _differs(F.lag(col).over(w), F.col(col))
    t = c.withColumn("_trig", (F.col("_start") | changed_local).cast("long"))

    first = F.struct(*[F.col(x) for x in change_cols], F.col("_start").alias("_s"))
    last = F.struct(*[F.col(x) for x in change_cols])
    groups = t.groupBy(key, "_chunk").agg(
        F.sum("_trig").alias("_n_local"),
        F.min_by(first, F.col("_pos")).alias("_first"),
        F.max_by(last, F.col("_pos")).alias("_last"),
    )
    gw = Window.partitionBy(key).orderBy("_chunk")
    prev_last = F.lag("_last").over(gw)
    boundary = F.lit(False)
    for col in change_cols:
        boundary = boundary | _differs(prev_last[col], F.col("_first")[col])
    groups = groups.withColumn("_boundary", (~F.col("_first._s") & boundary).cast("long"))
    groups = groups.withColumn(
        "_offset",
        F.coalesce(F.sum(F.col("_n_local") + F.col("_boundary")).over(gw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(key, "_chunk", "_offset", "_boundary")
    running = F.sum("_trig").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (
        t.join(groups, [key, "_chunk"], "inner")
        .withColumn(out, (F.lit(1) + F.col("_offset") + F.col("_boundary") + running).cast("bigint"))
        .drop("_chunk", "_pos", "_start", "_trig", "_offset", "_boundary")
    )


def carry_last_known(df: DataFrame, key: str, order: Sequence[Column], value: str, out: str) -> DataFrame:
    """Per key and in ``order``: the latest non-null ``value`` at or before each row (as-of lookup).

    This is the as-of join: union the event rows and the rows that carry values,
    order them in time per key, and carry the last known value forward. Chunks of a
    hot key are scanned in parallel and the value known at the end of each chunk
    is handed to the next one through a small per-chunk summary.
    """
    c = range_chunks(df, key, order)
    w = Window.partitionBy(key, "_chunk").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    t = c.withColumn("_local", F.last(F.col(value), ignorenulls=True).over(w))
    summary = t.groupBy(key, "_chunk").agg(F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col("_pos"))).alias("_chunk_last"))
    gw = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carry", F.last("_chunk_last", ignorenulls=True).over(gw)).select(key, "_chunk", "_carry")
    return t.join(summary, [key, "_chunk"], "inner").withColumn(out, F.coalesce("_local", "_carry")).drop("_chunk", "_pos", "_local", "_carry")


def previous_values(df: DataFrame, key: str, order: Sequence[Column], cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Per key and in ``order``: the values of ``cols`` on the previous row (null on the first).

    A chunked ``lag``: inside a chunk the previous row is local; the first row of a
    chunk takes the last row of the key's previous chunk from a per-chunk summary.
    """
    c = range_chunks(df, key, order)
    w = Window.partitionBy(key, "_chunk").orderBy("_pos")
    t = c
    for col in cols:
        t = t.withColumn(f"{prefix}{col}", F.lag(col).over(w))
    t = t.withColumn("_first_in_chunk", F.lag("_pos").over(w).isNull())
    summary = t.groupBy(key, "_chunk").agg(F.max_by(F.struct(*[F.col(x) for x in cols]), F.col("_pos")).alias("_last"))
    gw = Window.partitionBy(key).orderBy("_chunk")
    summary = summary.withColumn("_carry", F.lag("_last").over(gw)).select(key, "_chunk", "_carry")
    out = t.join(summary, [key, "_chunk"], "inner")
    for col in cols:
        out = out.withColumn(f"{prefix}{col}", F.when(F.col("_first_in_chunk"), F.col("_carry")[col]).otherwise(F.col(f"{prefix}{col}")))
    return out.drop("_chunk", "_pos", "_first_in_chunk", "_carry")

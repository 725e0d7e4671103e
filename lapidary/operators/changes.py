"""Change logs to current tables: current version, merge, delta feeds and change reads.

A change log holds full row images with an operation code (I, U, D), a change
sequence and the pull day. All reductions here are per key and use partial
aggregation (``max`` / ``max_by``) followed by semi-joins on (key, value), so a
hot key is pre-reduced on the map side and never sorted whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapidary.operators.relational import top_by_struct


def rows_of_newest_day(log: DataFrame, key: str, day: str) -> DataFrame:
    """Per key, every row of that key's newest day (ties kept)."""
    newest = log.groupBy(key).agg(F.max(day).alias(day))
    return log.join(newest, [key, day], "left_semi")


def current_version(log: DataFrame, key: str, day: str, as_of, op: str = "sys_change_operation", deletes: str = "ever") -> DataFrame:
    """Current table as of ``as_of`` from a change log.

    ``deletes='ever'`` removes every key that was ever deleted, also by a delete
    after ``as_of`` or before a re-insert. ``deletes='latest'`` removes a key only
    when its newest day on or before ``as_of`` holds a delete.
    """
    upto = log.filter(F.col(day) <= F.lit(as_of))
    current = rows_of_newest_day(upto, key, day)
    if deletes == "ever":
        dead = log.filter(F.col(op) == "D").select(key)
    elif deletes == "latest":
        dead = current.filter(F.col(op) == "D").select(key)
    else:
        raise ValueError(f"deletes must be 'ever' or 'latest', not {deletes!r}")
    return current.join(dead, key, "left_anti")


def latest_change(log: DataFrame, key: str, seq: str, cols: Sequence[str], landed: str | None = "load_date") -> DataFrame:
    """Per key the row with the greatest change sequence.

    A sequence landed more than once applies once, as its last landing: among
    rows sharing the greatest sequence the latest ``landed`` day wins.
    """
    order = [F.col(seq)]
    if landed and landed in log.columns:
        order.append(F.unix_date(F.col(landed)))
    return top_by_struct(log, [key], order, [c for c in cols if c != key])


def merge_changes(current: DataFrame, batch: DataFrame, key: str, seq: str, cols: Sequence[str]) -> DataFrame:
    """MERGE of a change batch into a table that keeps tombstones.

    The result per key is the change with the greatest sequence seen so far, deletes
    included as tombstones, so the merge is idempotent and order-independent: a
    repeated or late batch can never bring back an older image.
    """
    keep = [key, *[c for c in cols if c != key]]
    both = current.select(*keep).unionByName(batch.select(*keep))
    return latest_change(both, key, seq, cols)


def extract_as_of(log: DataFrame, key: str, seq: str, day: str, as_of, cols: Sequence[str], op: str = "sys_change_operation") -> DataFrame:
    """The source table as of a day: latest image per key among pulls up to that day, deletes dropped."""
    upto = log.filter(F.col(day) <= F.lit(as_of))
    latest = latest_change(upto, key, seq, list(dict.fromkeys([op, *cols])))
    return latest.filter(F.col(op) != "D").select(key, *[c for c in cols if c != key])


def delta_feed(today: DataFrame, yesterday: DataFrame) -> DataFrame:
    """Rows of today's extract not present identically yesterday (nulls equal); no deletes."""
    return today.subtract(yesterday)


def incremental_read(source: DataFrame, day: str, target_max, until) -> DataFrame:
    """Rows newer than what the target holds, up to ``until`` (everything up to it if empty)."""
    cond = F.col(day) <= F.lit(until)
    if target_max is not None:
        cond = cond & (F.col(day) > F.lit(target_max))
    return source.filter(cond)


def change_feed(base: DataFrame, changes: DataFrame, key: str, op: str = "sys_change_operation") -> DataFrame:
    """Distinct (key, op) pairs joined to the base table; deletes carry only their key."""
    pairs = changes.select(key, op).distinct()
    joined = pairs.join(base, key, "left")
    base_cols = [c for c in base.columns if c != key]
    return joined.select(key, op, *[F.when(F.col(op) != "D", F.col(c)).alias(c) for c in base_cols])


def marked_delta(rows: DataFrame, day: str, newest) -> DataFrame:
    """Rows of the ``newest`` day with ``in_delta``: whether no earlier day in ``rows`` has the same values (nulls equal).

    ``rows`` holds the result of the same rules for each day, told apart by ``day``; repeated rows become one.
    """
    values = [c for c in rows.columns if c != day]
    seen = rows.groupBy(*values).agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
    return seen.filter(F.col("_last") == F.lit(newest)).select(*values, (F.col("_first") == F.lit(newest)).alias("in_delta"))

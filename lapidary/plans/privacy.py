"""Privacy: subject purges across tables and versions, pseudonymized copies.

Purge requests name a table and up to two key columns with text values. Keys
are matched with equi-joins per (table, key columns) shape; the set of shapes
is bounded metadata read on the driver, the matching itself runs on Spark.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.functions.fakes import MASK, fake
from lapidary.session import ensure_checkpoint_dir, work_dir
from lapidary.sources.tables import read_table
from lapidary.sources.segments import SegmentTable
from lapidary.sources.store import VersionedTable

PURGE_AS_OF = "2024-12-31"
PURGE_TABLES = ["account_changes", "web_events", "claim_headers"]

#: Column treatment of the masked account log: kept as is, masked, or faked by kind.
ACCOUNT_MAPPING = {
    "ct_id": "skip", "account_id": "skip", "sys_change_operation": "skip", "load_date": "skip", "updated_ts": "skip",
    "phone_home": "mask", "phone_work": "mask", "phone_cell": "mask",
    "first_name": "first_name", "last_name": "last_name", "email": "email", "city": "city",
}
ACCOUNT_OUTPUT = ["ct_id", "account_id", "sys_change_operation", "load_date", "updated_ts", "phone_home", "phone_work", "phone_cell",
                  "first_name", "last_name", "email", "city", "account_number", "address_line1", "address_line2", "state",
                  "postal_code", "birth_date_text", "preferred_phone_type"]
DEFAULT_SECRET = "lapidary-pseudonyms"


def due_requests(requests: DataFrame, as_of: str) -> DataFrame:
    flag = F.upper(F.trim(F.col("purge_flag")))
    date = F.trim(F.col("purge_date"))
    return requests.filter((flag == "Y") & date.isNotNull() & (date != "") & (date <= F.lit(as_of)))


def _match_condition(table: DataFrame, r: DataFrame, pk1: str, pk2: str | None):
    cond = table[pk1].cast("string") == r["entity_pk01_value"]
    if pk2 is not None:
        cond = cond & (table[pk2].cast("string") == r["entity_pk02_value"])
    return cond


def _requests_of_shape(reqs: DataFrame, pk1: str, pk2: str | None) -> DataFrame:
    r = reqs.filter((F.col("primary_key01") == pk1) & (F.col("primary_key02").eqNullSafe(F.lit(pk2))))
    return r.select("request_id", "entity_pk01_value", "entity_pk02_value")


def _matches(table: DataFrame, reqs: DataFrame, shapes: list[tuple]) -> DataFrame:
    """``request_id``, ``file`` and ``n``: rows that each due request matches, by file (a row may count for several requests).

    Only key columns are read.
    """
    parts = []
    for pk1, pk2 in shapes:
        keys = table.select(*{pk1, pk2 or pk1}, F.col("_metadata.file_path").alias("file"))
        r = _requests_of_shape(reqs, pk1, pk2)
        parts.append(keys.join(r, _match_condition(keys, r, pk1, pk2)).groupBy("request_id", "file").agg(F.count(F.lit(1)).alias("n")))
    return reduce(DataFrame.union, parts)


def _without_subjects(table: DataFrame, reqs: DataFrame, shapes: list[tuple]) -> DataFrame:
    """The table minus every row any due request matches (anti-joins on the request keys)."""
    keep = table
    for pk1, pk2 in shapes:
        r = _requests_of_shape(reqs, pk1, pk2)
        keep = keep.join(r, _match_condition(keep, r, pk1, pk2), "left_anti")
    return keep


def purge_subjects(spark: SparkSession, tables: dict[str, SegmentTable], requests: DataFrame, as_of: str, root: str) -> DataFrame:
    """Erase due subjects from every named table and all its versions, verify, mark requests done.

    Only files that hold a subject are rewritten. Files of earlier runs leave the tables too, but their owner must delete
    them: the tables list them as retired. The marked requests are stored in ``root``. Fails, before anything is changed,
    when a due request names a table that isn't given. Returns the rows that each request matched in its table.
    """
    due = due_requests(requests, as_of).cache()
    shapes_by_table: dict[str, list[tuple]] = {}
    for t, pk1, pk2 in due.select("table_name", "primary_key01", "primary_key02").distinct().collect():
        shapes_by_table.setdefault(t, []).append((pk1, pk2))
    unknown = sorted(str(t) for t in shapes_by_table if t not in tables)
    if unknown:
        raise ValueError(f"purge requests name unknown tables: {', '.join(unknown)}")

    def purge_table(name: str) -> DataFrame:
        shapes, table = shapes_by_table[name], tables[name]
        reqs = due.filter(F.col("table_name") == name)

        def found(paths: Iterable[str]) -> DataFrame:
            return _matches(spark.read.parquet(*paths), reqs, shapes)

        removed = found(table.live()).groupBy("request_id").agg(F.sum("n").alias("rows_removed")).checkpoint()
        files = {table.path_of(row["file"]) for row in found(table.stored()).select("file").distinct().collect()}
        table.rewrite(files, lambda rows: _without_subjects(rows, reqs, shapes))
        if found(table.stored()).limit(1).count():
            raise RuntimeError(f"purged subjects are still present in {name}")
        return reqs.select("request_id", "table_name").join(removed, "request_id", "left")

    # tables are independent, so each is rewritten and verified in its own thread of Spark jobs
    ensure_checkpoint_dir(spark)
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(purge_table, shapes_by_table))
    done = due.select("request_id").withColumn("_done", F.lit(True))
    marked = requests.join(done, "request_id", "left").select(
        *[c for c in requests.columns if c not in ("purge_flag", "requester_email")],
        F.when(F.col("_done"), F.lit("DONE")).otherwise(F.col("purge_flag")).alias("purge_flag"),
        F.when(F.col("_done"), F.lit("")).otherwise(F.col("requester_email")).alias("requester_email"),
    )
    VersionedTable(spark, f"{root}/purge_requests").commit(marked)
    none = spark.createDataFrame([], "request_id long, table_name string, rows_removed long")
    report = reduce(DataFrame.union, results, none).select("request_id", "table_name", F.coalesce("rows_removed", F.lit(0)).alias("rows_removed"), F.lit(0).cast("bigint").alias("rows_remaining"))
    report = report.checkpoint()
    due.unpersist()
    return report


def run_purge_subjects(spark: SparkSession, d: str) -> DataFrame:
    """Store the lake's tables as segments, then purge them."""
    root, tables = work_dir(spark, "purge_subjects"), {}
    for name in PURGE_TABLES:
        tables[name] = SegmentTable(spark, f"{root}/{name}")
        tables[name].append(read_table(spark, d, name))
    return purge_subjects(spark, tables, read_table(spark, d, "purge_requests"), PURGE_AS_OF, root)


def pseudonymize(df: DataFrame, mapping: dict[str, str], output: list[str], secret: str = DEFAULT_SECRET) -> DataFrame:
    """Per column: keep ('skip'), mask ('mask') or fake by kind; unlisted columns become '****'."""
    cols = []
    for c in output:
        how = mapping.get(c)
        if how == "skip":
            cols.append(F.col(c))
        elif how is None or how == "mask":
            cols.append(F.lit(MASK).alias(c))
        else:
            cols.append(fake(how, F.col(c), secret).alias(c))
    return df.select(*cols)


def run_pseudonymize_accounts(spark: SparkSession, d: str) -> DataFrame:
    return pseudonymize(read_table(spark, d, "account_changes"), ACCOUNT_MAPPING, ACCOUNT_OUTPUT)


def rolling_masked_copy(spark: SparkSession, source: DataFrame, target: str, days: int, as_of: dt.date) -> DataFrame:
    """Keep the last ``days`` pull days of the source as pseudonymized segments, one a day.

    Days that left the window are dropped, whichever run stored them; days that are missing, or whose number
    of rows has changed, are stored anew. Returns source and target rows per day.
    """
    copy, start = SegmentTable(spark, target), as_of - dt.timedelta(days=days - 1)
    window = source.filter((F.col("load_date") >= F.lit(start)) & (F.col("load_date") <= F.lit(as_of)))

    def per_day(rows: DataFrame | None, name: str) -> DataFrame:
        rows = window.limit(0) if rows is None else rows
        return rows.groupBy("load_date").agg(F.count(F.lit(1)).alias(name))

    wanted = per_day(window, "source_rows")
    kept = {row[0].isoformat() for row in wanted.join(per_day(copy.read(), "source_rows"), ["load_date", "source_rows"]).select("load_date").collect()}
    missing = window.filter(~F.col("load_date").cast("string").isin(list(kept)))
    masked = pseudonymize(missing, ACCOUNT_MAPPING, ACCOUNT_OUTPUT)
    copy.append_parts(masked, "load_date", remove=[path for path, row in copy.live().items() if row.tag not in kept])
    copy.delete_retired()
    both = wanted.join(per_day(copy.read(), "target_rows"), "load_date", "full")
    source_rows, target_rows = (F.coalesce(c, F.lit(0)) for c in ("source_rows", "target_rows"))
    return both.select("load_date", source_rows.alias("source_rows"), target_rows.alias("target_rows"), (source_rows == target_rows).alias("counts_match"))


def run_rolling_masked_copy(spark: SparkSession, d: str, days: int = 90) -> DataFrame:
    """Build the window as of 30 days before the newest pull, then roll it to the newest pull."""
    source = read_table(spark, d, "account_changes")
    newest = source.agg(F.max("load_date")).first()[0]
    target = work_dir(spark, "rolling_masked_copy") + "/accounts_masked"
    rolling_masked_copy(spark, source, target, days, newest - dt.timedelta(days=30))
    return rolling_masked_copy(spark, source, target, days, newest)

"""Table housekeeping: snapshot expiry, archiving, schema evolution and JSON exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.operators.relational import newest_value
from lapidary.session import work_dir
from lapidary.sources.files import copy_table, list_names, table_exists, write_json_parts
from lapidary.sources.segments import SegmentTable
from lapidary.sources.tables import read_table, table_path

EXPIRY_AS_OF = dt.date(2024, 12, 31)


def expire_days(table: SegmentTable, as_of: dt.date, keep_days: int) -> list[str]:
    """Drop the segments of days up to ``as_of - keep_days``, whichever run stored them; returns those days."""
    last = (as_of - dt.timedelta(days=keep_days)).isoformat()
    expired = {path: row.tag for path, row in table.live().items() if row.tag <= last}
    table.remove(expired)
    table.delete_retired()
    return sorted(set(expired.values()))


def snapshot_expiry(spark: SparkSession, jobs: DataFrame, root: str, as_of: dt.date = EXPIRY_AS_OF, keep_days: int = 1) -> DataFrame:
    """Store policy snapshots by day, drop the expired days, return what remains.

    A day that is stored again replaces its earlier copy.
    """
    table = SegmentTable(spark, f"{root}/policy_jobs")
    days = {row[0].isoformat() for row in jobs.select("bq_load_date").distinct().collect()}
    table.append_parts(jobs, "bq_load_date", remove=[path for path, row in table.live().items() if row.tag in days])
    expire_days(table, as_of, keep_days)
    left = table.read()
    return (jobs.limit(0) if left is None else left).select("job_id", "policy_number", "model_number", "bq_load_date")


def run_snapshot_expiry(spark: SparkSession, d: str) -> DataFrame:
    return snapshot_expiry(spark, read_table(spark, d, "policy_jobs"), work_dir(spark, "snapshot_expiry"))


def archive_tables(spark: SparkSession, tables_dir: str, prefix: str, archive: str) -> DataFrame:
    """Copy tables whose name starts with ``prefix`` into the archive; skip those already there."""
    rows = []
    for entry in list_names(spark, tables_dir):
        if not entry.startswith(prefix) or not entry.endswith(".parquet"):
            continue
        name = entry[: -len(".parquet")]
        source_rows = spark.read.parquet(table_path(tables_dir, name)).count()
        target = f"{archive}/{name}"
        if table_exists(spark, target):
            archived, skipped = spark.read.parquet(target).count(), True
        else:
            archived, skipped = copy_table(spark, table_path(tables_dir, name), target), False
        if archived != source_rows:
            raise RuntimeError(f"archive of {name} holds {archived} rows, source {source_rows}")
        rows.append((name, source_rows, archived, skipped))
    return spark.createDataFrame(rows, "table_name string, source_rows long, archived_rows long, skipped boolean")


def run_archive_tables(spark: SparkSession, d: str) -> DataFrame:
    return archive_tables(spark, d, "claim_", work_dir(spark, "archive_tables"))


def schema_evolution_append(spark: SparkSession, jobs: DataFrame, table: str) -> DataFrame:
    """Store older snapshots with a narrow schema, append the newest day with new columns.

    Old files stay as written; readers merge the schemas and see nulls for the
    new columns in old rows.
    """
    newest = newest_value(jobs, "bq_load_date")
    jobs.filter(F.col("bq_load_date") < F.lit(newest)).select("job_id", "policy_number", "bq_load_date").write.mode("errorifexists").parquet(table)
    incoming = jobs.filter(F.col("bq_load_date") == F.lit(newest)).select("job_id", "policy_number", "bq_load_date", "agency_code", "insured_state")
    incoming.write.mode("append").parquet(table)
    return spark.read.option("mergeSchema", "true").parquet(table).select("job_id", "policy_number", "bq_load_date", "agency_code", "insured_state")


def run_schema_evolution_append(spark: SparkSession, d: str) -> DataFrame:
    return schema_evolution_append(spark, read_table(spark, d, "policy_jobs"), work_dir(spark, "schema_evolution_append") + "/policy_jobs")


def run_json_parts_export(spark: SparkSession, d: str) -> DataFrame:
    return write_json_parts(read_table(spark, d, "web_events"), work_dir(spark, "json_parts_export"), 100_000, "web_events")

"""Load audits, warehouse data-quality checks and the quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.operators.quality import CheckFailed, check_missing, check_unique, enforce_checks
from lapidary.plans.policy import newest_snapshot
from lapidary.session import work_dir
from lapidary.sources.tables import read_table
from lapidary.sources.store import path_exists


def load_reconciliation(audits: DataFrame) -> DataFrame:
    """Source, landed and loaded counts per load run, with differences, verdict and reason."""
    s_l = F.col("landed_count") - F.col("source_count")
    l_l = F.col("loaded_count") - F.col("landed_count")
    reason = (
        F.when(F.col("source_count").isNull() | F.col("loaded_count").isNull(), "missing count")
        .when(s_l != 0, "landing mismatch")
        .when(l_l != 0, "load mismatch")
        .otherwise("ok")
    )
    verdict = F.when(F.coalesce((s_l == 0) & (l_l == 0), F.lit(False)), "PASS").otherwise("FAIL")
    return audits.select("audit_id", "run_id", "source_system", "table_name", "load_date", "pull_type",
                         s_l.alias("source_minus_landed"), l_l.alias("landed_minus_loaded"), verdict.alias("verdict"), reason.alias("reason"))


def table_reconciliation(audits: DataFrame) -> DataFrame:
    g = audits.groupBy("source_system", "table_name").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("source_count").alias("source_total"), F.sum("loaded_count").alias("target_total"),
        F.count_if(F.col("source_count").isNull() | F.col("loaded_count").isNull()).alias("_nulls"),
    )
    matched = (F.col("_nulls") == 0) & F.coalesce(F.col("source_total") == F.col("target_total"), F.lit(False))
    return g.select("source_system", "table_name", "runs", "source_total", "target_total", matched.alias("matched"))


def storage_metrics(audits: DataFrame) -> DataFrame:
    return audits.groupBy("source_system", "load_date").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("landed_count").alias("landed_rows"), F.sum("loaded_count").alias("loaded_rows"),
        F.sum("landed_bytes").alias("landed_bytes"),
    )


def sla_report(audits: DataFrame) -> DataFrame:
    """Met, failed or late by hour band (contiguous bands), with a month-end remark."""
    late_us = F.unix_micros("finished_ts") - F.unix_micros("deadline_ts")
    hour = 3_600_000_000
    status = (
        F.when(F.col("finished_ts").isNull(), "FAILED")
        .when(late_us <= 0, "MET")
        .when(late_us <= hour, "LATE_0_1H")
        .when(late_us <= 2 * hour, "LATE_1_2H")
        .when(late_us <= 4 * hour, "LATE_2_4H")
        .otherwise("LATE_4H_PLUS")
    )
    minutes = F.when(F.col("finished_ts").isNull(), F.lit(None)).when(late_us <= 0, F.lit(0)).otherwise(F.floor(late_us / F.lit(60_000_000)))
    remark = F.when(F.col("load_date") == F.last_day("load_date"), F.lit("month end"))
    return audits.select("audit_id", "run_id", status.alias("status"), minutes.cast("bigint").alias("minutes_late"), remark.alias("remark"))


def duplicate_line_check(lines: DataFrame) -> DataFrame:
    return check_unique(lines, ["line_id"])


def missing_written_date_check(postings: DataFrame) -> DataFrame:
    return postings.filter((F.col("charge_group") == "Premium") & F.col("written_date").isNull()).select("posting_id", "job_id", "business_type")


def orphan_slice_check(slices: DataFrame, jobs: DataFrame) -> DataFrame:
    orphans = slices.join(jobs.select(F.col("job_id").alias("branch_id")).distinct(), "branch_id", "left_anti").select(
        F.lit("orphan_child").alias("check_side"), F.col("slice_id").alias("id")
    )
    bound = newest_snapshot(jobs).filter(F.col("transaction_status") == "Bound").select("job_id").distinct()
    childless = bound.join(slices.select(F.col("branch_id").alias("job_id")).distinct(), "job_id", "left_anti").select(
        F.lit("childless_parent").alias("check_side"), F.col("job_id").alias("id")
    )
    return orphans.unionByName(childless)


def missing_postings_check(slices: DataFrame, postings: DataFrame) -> DataFrame:
    items = slices.groupBy("branch_id", "fixed_id").agg(F.count(F.lit(1)).alias("n_slices"))
    posted = postings.select(F.col("job_id").alias("branch_id"), "fixed_id").filter(F.col("fixed_id").isNotNull())
    return check_missing(items, posted, ["branch_id", "fixed_id"])


def quality_gate_checks(lines: DataFrame, postings: DataFrame, slices: DataFrame, jobs: DataFrame) -> dict:
    return {
        "duplicate_line_check": lambda: duplicate_line_check(lines).select(F.col("line_id").cast("string").alias("key_value")),
        "missing_written_date_check": lambda: missing_written_date_check(postings).select(F.col("posting_id").cast("string").alias("key_value")),
        "orphan_slice_check": lambda: orphan_slice_check(slices, jobs).select(F.concat_ws(":", "check_side", F.col("id").cast("string")).alias("key_value")),
    }


def quality_gate(spark: SparkSession, checks: dict, allow_list: DataFrame | None, target: str, fail: bool = True) -> DataFrame:
    """Store the violations of the enabled checks as a table; fail the run when any remain."""

    def store(violations: DataFrame) -> DataFrame:
        violations.write.mode("overwrite").parquet(target)
        return spark.read.parquet(target)

    try:
        return enforce_checks(checks, allow_list, store)
    except CheckFailed:
        if fail or not _stored(spark, target):
            raise
        return spark.read.parquet(target)


def _stored(spark: SparkSession, target: str) -> bool:
    return path_exists(spark, target)


# --- jobs over the lake tables -------------------------------------------------


def _audits(spark, d):
    return read_table(spark, d, "load_audits")


def run_load_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    return load_reconciliation(_audits(spark, d))


def run_table_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    return table_reconciliation(_audits(spark, d))


def run_storage_metrics(spark: SparkSession, d: str) -> DataFrame:
    return storage_metrics(_audits(spark, d))


def run_sla_report(spark: SparkSession, d: str) -> DataFrame:
    return sla_report(_audits(spark, d))


def run_duplicate_line_check(spark: SparkSession, d: str) -> DataFrame:
    return duplicate_line_check(read_table(spark, d, "claim_lines"))


def run_missing_written_date_check(spark: SparkSession, d: str) -> DataFrame:
    return missing_written_date_check(read_table(spark, d, "premium_postings"))


def run_orphan_slice_check(spark: SparkSession, d: str) -> DataFrame:
    return orphan_slice_check(read_table(spark, d, "item_slices"), read_table(spark, d, "policy_jobs"))


def run_missing_postings_check(spark: SparkSession, d: str) -> DataFrame:
    return missing_postings_check(read_table(spark, d, "item_slices"), read_table(spark, d, "premium_postings"))


def run_quality_gate(spark: SparkSession, d: str) -> DataFrame:
    """Gate over the lake tables; returns the stored violations.

    The lake tables carry planted faults, so this entry point stores the violation
    table and returns it instead of raising; :func:`quality_gate` with ``fail=True``
    is what a pipeline calls to stop on violations.
    """
    checks = quality_gate_checks(
        read_table(spark, d, "claim_lines"), read_table(spark, d, "premium_postings"),
        read_table(spark, d, "item_slices"), read_table(spark, d, "policy_jobs"),
    )
    return quality_gate(spark, checks, None, work_dir(spark, "quality_gate"), fail=False)

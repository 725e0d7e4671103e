"""Daily warehouse build: pin, build, derive, check, then publish.

Order: pin the newest policy snapshot; build policy transactions, item slices and
the premium ledger; derive exposure, the product-risk spine and written premium;
run the data-quality and exposure checks; publish every table as a new version.
Checks run before publishing. With ``fail_on_violations`` a violation stops the
build before anything is published; otherwise violations are published beside
the tables for review.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.plans import exposure, operations, policy
from lapidary.session import work_dir
from lapidary.sources.store import VersionedTable
from lapidary.sources.tables import read_table


def warehouse_build(spark: SparkSession, tables_dir: str, root: str, fail_on_violations: bool = False) -> DataFrame:
    jobs = read_table(spark, tables_dir, "policy_jobs")
    slices = read_table(spark, tables_dir, "item_slices")
    postings = read_table(spark, tables_dir, "premium_postings")
    lines = read_table(spark, tables_dir, "claim_lines")
    versions = policy.bound_versions(jobs).checkpoint()
    tx_exposure = exposure.transaction_exposure(jobs)
    built = {
        "policy_transactions": policy.policy_transactions(jobs),
        "risk_item_slices": policy.risk_item_slices(versions, slices),
        "premium_ledger": policy.premium_ledger(postings, jobs, slices),
        "transaction_exposure": tx_exposure,
        "product_risk_spine": policy.product_risk_spine(versions, slices),
        "written_premium": policy.written_premium(postings, jobs),
    }
    checks = operations.quality_gate_checks(lines, postings, slices, jobs)
    checks["exposure_checks"] = lambda: exposure.exposure_checks(tx_exposure).select(
        F.concat_ws(":", "check_name", "policy_number", F.col("term_number").cast("string"), F.coalesce(F.col("job_id").cast("string"), F.lit(""))).alias("key_value")
    )
    violations = None
    for name, build in checks.items():
        part = build().select(F.lit(name).alias("check_name"), "key_value")
        violations = part if violations is None else violations.unionByName(part)
    violations = violations.checkpoint()
    n_violations = violations.count()
    if fail_on_violations and n_violations:
        raise RuntimeError(f"warehouse build stopped: {n_violations} data-quality violations")
    def publish(item):
        name, df = item
        table = VersionedTable(spark, f"{root}/{name}")
        version = table.commit(df)
        return name, table.read().count(), version

    # the tables are independent, so their Spark jobs are submitted side by side
    with ThreadPoolExecutor(max_workers=4) as pool:
        summary = list(pool.map(publish, {**built, "violations": violations}.items()))
    return spark.createDataFrame(summary, "table_name string, rows long, version long").withColumn(
        "violations_total", F.lit(n_violations).cast("bigint")
    )


def run_warehouse_build(spark: SparkSession, d: str) -> DataFrame:
    return warehouse_build(spark, d, work_dir(spark, "warehouse_build"))

"""Feeds for the customer data platform: customers, addresses, products, policies, transactions and their items.

A feed holds every row of a day and marks those that are new or changed since the day before. Rules run once over
both days, with the day as one more key; a row that both days give alike isn't part of the delta. Rows that
vanished are not sent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapidary.operators.changes import extract_as_of, marked_delta
from lapidary.operators.relational import drop_copies
from lapidary.plans.accounts import DAY, DELTA_DAY, EXTRACT_COLUMNS, KEY, SEQ, customer_delta_feed
from lapidary.plans.policy import MONEY, direct_premium, with_covered_slice
from lapidary.plans.scoring import lifetime_value_score
from lapidary.session import work_dir
from lapidary.sources.delivery import Delivery
from lapidary.sources.tables import read_table

SNAPSHOT = "bq_load_date"
PERSONAL_PRODUCTS = ["PJ", "PA"]
ADDRESS = ["address_line1", "address_line2", "city", "state", "zip", "zip_ext"]
#: Stands for a missing time when the later of two is wanted.
LONG_AGO = dt.datetime(1990, 1, 1)


def last_two_days(jobs: DataFrame) -> tuple[dt.date | None, DataFrame]:
    """The newest snapshot day, and the bound versions of it and the next older one, copies once."""
    days = [row[0] for row in jobs.select(SNAPSHOT).distinct().orderBy(F.col(SNAPSHOT).desc()).limit(2).collect()]
    rows = drop_copies(jobs.filter(F.col(SNAPSHOT).isin(days)), [SNAPSHOT, "job_id"])
    return (days or [None])[0], rows.filter(F.col("transaction_status") == "Bound")


def customer_addresses(changes: DataFrame, as_of: dt.date) -> DataFrame:
    """Cross-reference of customers and their addresses on a day; customers without any address part are absent."""
    customers = extract_as_of(changes, KEY, SEQ, DAY, as_of, ["address_line1", "address_line2", "city", "state", "postal_code"])
    split = F.col("postal_code").contains("-")
    zips = F.when(split, F.left("postal_code", F.lit(5))).otherwise(F.col("postal_code")), F.when(split, F.right("postal_code", F.lit(4)))
    rows = customers.select(KEY, *ADDRESS[:4], zips[0].alias("zip"), zips[1].alias("zip_ext"))
    return rows.filter(F.coalesce(*ADDRESS).isNotNull())


def address_feed(spark: SparkSession, changes: DataFrame, day: dt.date, root: str) -> DataFrame:
    """Each different address of the day's customers, with their number; the cross-reference is kept in ``root``."""
    customer_addresses(changes, day).write.mode("errorifexists").parquet(f"{root}/customer_addresses")
    today = spark.read.parquet(f"{root}/customer_addresses").withColumn("_today", F.lit(1))
    before = customer_addresses(changes, day - dt.timedelta(days=1)).withColumn("_today", F.lit(0))
    found = today.unionByName(before).groupBy(*ADDRESS).agg(F.sum("_today").alias("n_customers"), F.min("_today").alias("_known"))
    return found.filter("n_customers > 0").select(*ADDRESS, F.col("n_customers").cast("bigint").alias("n_customers"), (F.col("_known") == 1).alias("in_delta"))


def product_feed(jobs: DataFrame, slices: DataFrame) -> DataFrame:
    """Item classes insured under each product; a missing class is a value of its own."""
    newest, versions = last_two_days(jobs)
    name = F.trim("item_class")
    rows = slices.join(versions.select(SNAPSHOT, F.col("job_id").alias("branch_id"), "product_code"), "branch_id")
    return marked_delta(rows.select(SNAPSHOT, "product_code", F.when(name != "?", name).alias("item_class")), SNAPSHOT, newest)


def transaction_feed(jobs: DataFrame, postings: DataFrame) -> DataFrame:
    """Bound transactions with cost and accounting time."""
    newest, versions = last_two_days(jobs)
    direct = postings.filter(F.col("business_type") == "Direct").groupBy("job_id").agg(F.sum("amount").cast(MONEY).alias("_cost"))
    later = F.greatest(*(F.coalesce(F.col(c), F.lit(LONG_AGO).cast("timestamp_ntz")) for c in ("trans_eff_date", "job_close_date")))
    rows = versions.join(direct, "job_id", "left").select(
        SNAPSHOT, "job_id", F.sha2(F.concat(F.lit("GW_"), F.col("job_id").cast("string")), 256).alias("source_transaction_number"),
        "job_number", "policy_number", "account_number", "tran_type", later.alias("accounting_ts"), "job_close_date", "period_end_date",
        F.coalesce("_cost", F.lit(0).cast(MONEY)).alias("transaction_cost"), F.lit("USD").alias("currency"),
    )
    return marked_delta(rows, SNAPSHOT, newest)


def transaction_item_feed(jobs: DataFrame, postings: DataFrame, slices: DataFrame) -> DataFrame:
    """Each direct premium posting of a bound transaction, with the item slice it covers."""
    newest, versions = last_two_days(jobs)
    direct = postings.filter(F.col("business_type") == "Direct").select("posting_id", "job_id", "fixed_id", "coverage_public_id", "amount", "charge_group", "effective_date")
    periods = versions.select(SNAPSHOT, "job_id", "period_eff_date", "period_end_date")
    items = slices.select(
        "branch_id", "fixed_id", "slice_id", "effective_date", "expiration_date", "item_number", "item_class", "coverage_type_code", "item_limit", "is_inactive"
    )
    rows = with_covered_slice(direct.join(periods, "job_id"), items, [SNAPSHOT, "posting_id"]).select(
        SNAPSHOT, "posting_id", "job_id", "coverage_public_id", F.col("amount").cast(MONEY).alias("amount"),
        F.when(F.col("charge_group") == "Premium", "PREMIUM").otherwise("ADJUSTMENTS").alias("charge_sub_group"),
        "slice.item_number", "slice.item_class", "slice.coverage_type_code", F.col("slice.item_limit").cast(MONEY).alias("item_value"),
        F.col("slice.effective_date").alias("item_effective_ts"), F.col("slice.expiration_date").alias("item_expiration_ts"),
        F.col("slice.is_inactive").alias("is_item_inactive"),
    )
    return marked_delta(rows, SNAPSHOT, newest)


def policy_feed(jobs: DataFrame, postings: DataFrame, slices: DataFrame, factors: DataFrame) -> DataFrame:
    """Each personal policy term with status, premium and lifetime-value rank (a new rank alone makes no change)."""
    newest, versions = last_two_days(jobs)
    versions = versions.filter(F.col("product_code").isin(PERSONAL_PRODUCTS))
    term = [SNAPSHOT, "policy_number", "term_number"]
    charged = direct_premium(postings).groupBy("job_id").agg(F.sum("amount").alias("_premium"))
    premium = F.coalesce(F.sum("_premium").over(Window.partitionBy(*term)), F.lit(0)).cast(MONEY)
    last = Window.partitionBy(*term).orderBy(F.col("model_number").desc(), F.col("job_id").desc())
    rows = versions.join(charged, "job_id", "left").withColumns({"premium": premium, "_n": F.row_number().over(last)}).filter("_n = 1")
    cancelled = F.when(F.col("cancel_eff_date").isNotNull(), F.greatest("cancel_eff_date", "job_close_date"))
    rows = rows.select(
        *term, "account_number", "product_code", "source_of_business", "period_eff_date", "period_end_date", cancelled.alias("cancelled_ts"),
        (F.col("cancel_eff_date").isNull() & (F.to_date("period_end_date") >= F.col(SNAPSHOT))).alias("is_active"), "premium",
    )
    marked = marked_delta(rows, SNAPSHOT, newest)
    ranks = lifetime_value_score(jobs, slices, factors).select("policy_number", "ltv_rank")
    return marked.join(ranks, "policy_number", "left").select(*[c for c in marked.columns if c != "in_delta"], "ltv_rank", "in_delta")


def customer_feeds_delivery(spark: SparkSession, changes: DataFrame, jobs: DataFrame, postings: DataFrame, slices: DataFrame, day: dt.date, root: str) -> DataFrame:
    """Deliver five feeds, each in full and as a delta, as dated CSV files that are published together.

    Returns rows delivered per feed.
    """
    customers = extract_as_of(changes, KEY, SEQ, DAY, day, [c for c in EXTRACT_COLUMNS if c != KEY])
    files = {"customer_full": customers, "customer_delta": customer_delta_feed(changes, day)}
    marked = {
        "address": address_feed(spark, changes, day, root),
        "product": product_feed(jobs, slices),
        "transaction": transaction_feed(jobs, postings),
        "transaction_item": transaction_item_feed(jobs, postings, slices),
    }
    for name, rows in marked.items():
        rows.write.mode("errorifexists").parquet(f"{root}/feeds/{name}")  # computed once for both files
        rows = spark.read.parquet(f"{root}/feeds/{name}")
        files |= {f"{name}_full": rows.drop("in_delta"), f"{name}_delta": rows.filter("in_delta").drop("in_delta")}
    manifest = Delivery(spark, f"{root}/deliveries", day).publish(files)
    feed, kind = F.regexp_replace("file", "_(full|delta)$", ""), F.substring_index("file", "_", -1)

    def delivered(of: str) -> F.Column:
        return F.sum(F.when(kind == of, F.col("delivered"))).alias(f"{of}_rows")

    return manifest.groupBy(feed.alias("feed")).agg(delivered("full"), delivered("delta"))


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]


def run_address_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address_feed(spark, read_table(spark, tables_dir, "account_changes"), DELTA_DAY, work_dir(spark, "address_feed"))


def run_product_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_feed(*_tables(spark, tables_dir, "policy_jobs", "item_slices"))


def run_transaction_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transaction_feed(*_tables(spark, tables_dir, "policy_jobs", "premium_postings"))


def run_transaction_item_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transaction_item_feed(*_tables(spark, tables_dir, "policy_jobs", "premium_postings", "item_slices"))


def run_policy_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return policy_feed(*_tables(spark, tables_dir, "policy_jobs", "premium_postings", "item_slices", "model_factors"))


def run_customer_feeds_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _tables(spark, tables_dir, "account_changes", "policy_jobs", "premium_postings", "item_slices")
    return customer_feeds_delivery(spark, *tables, DELTA_DAY, work_dir(spark, "customer_feeds_delivery"))

"""Policy versions, item slices and the premium ledger.

``policy_jobs`` holds one row per policy version and daily snapshot. Jobs of the
warehouse pin the newest snapshot first (a pushed-down partition filter), drop the
re-landed copies and keep bound versions. Item slices are effective-dated with
half-open validity; an open bound falls back to the policy period's bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapidary.functions.keys import hash_key
from lapidary.operators.relational import drop_copies, pin_newest, top_by_struct
from lapidary.session import work_dir
from lapidary.sources.store import write_partitioned
from lapidary.sources.tables import read_table

MONEY = "decimal(38,9)"

#: Source-system prefix of the hashed transaction key.
POLICY_SOURCE = "GWPC"


def newest_snapshot(jobs: DataFrame) -> DataFrame:
    """Rows of the newest ``bq_load_date``, repeats kept."""
    return pin_newest(jobs, "bq_load_date")


def bound_versions(jobs: DataFrame) -> DataFrame:
    """Bound versions of the newest snapshot, one row per job (copies share job_id and day)."""
    return drop_copies(newest_snapshot(jobs), ["bq_load_date", "job_id"]).filter(F.col("transaction_status") == "Bound")


def slice_start() -> Column:
    return F.coalesce(F.col("effective_date"), F.col("period_eff_date"))


def slice_end() -> Column:
    return F.coalesce(F.col("expiration_date"), F.col("period_end_date"))


def in_effect_at(at: Column) -> Column:
    """Half-open validity test of a slice joined to its policy period."""
    return (slice_start() <= at) & (at < slice_end())


def slices_of_versions(versions: DataFrame, slices: DataFrame) -> DataFrame:
    """Slices joined to their version's dates by the branch key (an equi-join)."""
    v = versions.select(
        F.col("job_id").alias("branch_id"), "period_eff_date", "period_end_date", "trans_eff_date", "product_code"
    )
    return slices.join(v, "branch_id", "inner")


def effective_items(versions: DataFrame, slices: DataFrame) -> DataFrame:
    """Per version and item, the slice in effect at the version's effective date.

    Several slices in effect: the later start, then the greater slice id wins.
    """
    cand = slices_of_versions(versions, slices).filter(in_effect_at(F.col("trans_eff_date")))
    w = Window.partitionBy("branch_id", "fixed_id").orderBy(slice_start().desc(), F.col("slice_id").desc())
    return cand.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n").withColumnRenamed("branch_id", "job_id")


def latest_policy_snapshot(jobs: DataFrame) -> DataFrame:
    return newest_snapshot(jobs).select(
        "job_id", "policy_number", "job_number", "tran_type", "term_number", "model_number", "transaction_status", "bq_load_date"
    )


def policy_transactions(jobs: DataFrame) -> DataFrame:
    """Bound versions with a hashed key, tenure in years and the account's product lines."""
    v = bound_versions(jobs)
    products = v.groupBy("account_number").agg(
        F.array_join(F.array_sort(F.collect_set("product_code")), ",").alias("account_products")
    )
    tenure = F.round(F.datediff(F.to_date("trans_eff_date"), F.to_date("original_eff_date")) / F.lit(365.0), 0).cast("bigint")
    return v.join(products, "account_number", "left").select(
        "job_id", "policy_number", "account_number", "job_number", "tran_type", "term_number", "model_number", "product_code",
        hash_key(F.lit(POLICY_SOURCE), F.col("job_number")).alias("transaction_key"),
        tenure.alias("tenure_years"),
        "account_products",
    )


def risk_item_slices(versions: DataFrame, slices: DataFrame) -> DataFrame:
    """Slices per bound version, flagged when in effect, ranked with the effective one first."""
    s = slices_of_versions(versions, slices).withColumn("is_effective", in_effect_at(F.col("trans_eff_date")))
    w = Window.partitionBy("branch_id", "fixed_id").orderBy(F.col("is_effective").desc(), slice_start().desc(), F.col("slice_id").desc())
    return s.select("slice_id", "branch_id", "fixed_id", "is_effective", F.row_number().over(w).alias("slice_rank"))


def with_covered_slice(postings: DataFrame, slices: DataFrame, per: list[str]) -> DataFrame:
    """Postings, unique by ``per`` and joined to their job's period, with ``slice``: the item slice each one covers.

    Of several slices in effect at the posting's effective date the latest-expiring wins, then the
    greater id; ``slice`` is null without one. Its open bounds are filled from the period.
    """
    s = slices.select(F.col("branch_id").alias("job_id"), "fixed_id", F.struct(*[c for c in slices.columns if c not in ("branch_id", "fixed_id")]).alias("slice"))
    at = F.col("effective_date").cast("timestamp_ntz")
    start = F.coalesce(F.col("slice.effective_date"), F.col("period_eff_date"))
    end = F.coalesce(F.col("slice.expiration_date"), F.col("period_end_date"))
    filled = F.col("slice").withField("effective_date", start).withField("expiration_date", end)
    cand = postings.join(s, ["job_id", "fixed_id"], "left").withColumn("slice", F.when((start <= at) & (at < end), filled))
    w = Window.partitionBy(*per).orderBy(F.col("slice.expiration_date").desc_nulls_last(), F.col("slice.slice_id").desc_nulls_last())
    return cand.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")


def premium_ledger(postings: DataFrame, jobs: DataFrame, slices: DataFrame) -> DataFrame:
    """Attach each direct posting to the slice it covers and pro-rate it over the period.

    The latest-expiring slice wins per posting.
    """
    j = drop_copies(newest_snapshot(jobs), ["bq_load_date", "job_id"]).select("job_id", "period_eff_date", "period_end_date")
    p = postings.filter(F.col("business_type") == "Direct").join(j, "job_id", "inner")
    dated = slices.select("branch_id", "fixed_id", "slice_id", "effective_date", "expiration_date")
    picked = with_covered_slice(p, dated, ["posting_id"]).withColumn("slice_id", F.col("slice.slice_id"))
    own_days = F.datediff(F.col("expiration_date"), F.col("effective_date"))
    period_days = F.datediff(F.to_date("period_end_date"), F.to_date("period_eff_date"))
    prorated = F.try_divide(F.col("amount").cast(MONEY) * own_days, period_days.cast("decimal(10,0)"))
    return picked.select(
        "posting_id", "job_id", "fixed_id", "slice_id", F.col("amount").cast(MONEY).alias("amount"),
        F.round(prorated, 2).cast("decimal(18,2)").alias("prorated_amount"), "is_onset",
    )


#: Item features that coverages carry as columns.
COVERAGE_FEATURES = ["metal", "stone_type", "carat_weight", "appraisal_year", "gender", "stone_count"]


def coverage_attributes(postings: DataFrame, versions: DataFrame, slices: DataFrame, features: list[str] = COVERAGE_FEATURES) -> DataFrame:
    """Coverages of all levels per bound version, resolved to one item slice, with chosen item features as columns.

    Every coverage in the ledger appears. Policy-level coverages have no item, and items without a slice
    leave the item's columns null. Of a repeated feature name the smallest value counts.
    """
    keys = ["job_id", "coverage_public_id", "coverage_code", "coverage_level", "fixed_id"]
    bound = postings.join(versions.select("job_id"), "job_id", "left_semi")
    coverages = bound.groupBy(*keys).agg(F.min("effective_date").alias("coverage_start"), F.max("expiration_date").alias("coverage_end"))
    first = risk_item_slices(versions, slices).filter("slice_rank = 1").select("slice_id", "is_effective")

    def feature(name: str) -> Column:
        return F.array_min(F.transform(F.filter("features", lambda f: f["name"] == name), lambda f: f["value"])).alias(name)

    items = slices.join(first, "slice_id").select(
        F.col("branch_id").alias("job_id"), "fixed_id", "slice_id", "is_effective", "item_class", F.col("item_limit").cast(MONEY).alias("item_limit"), "risk_state",
        *map(feature, features),
    )
    joined = coverages.join(items, ["job_id", "fixed_id"], "left")
    return joined.select(*keys, "coverage_start", "coverage_end", *[c for c in items.columns if c not in keys])


def ceded_premium_ledger(postings: DataFrame) -> DataFrame:
    """Reinsurance postings with commission, booked at the later of posting and effective date."""
    c = postings.filter(F.col("business_type") == "Ceded")
    commission = F.col("amount").cast(MONEY) * F.col("commission_rate").cast("decimal(12,3)")
    return c.select(
        "posting_id", "job_id", "agreement_number", F.col("amount").cast(MONEY).alias("ceded_amount"), "ceding_rate",
        F.round(commission, 2).cast("decimal(18,2)").alias("commission_amount"),
        F.greatest(F.to_date("posted_ts"), F.col("effective_date")).alias("accounting_date"),
    )


def direct_premium(postings: DataFrame) -> DataFrame:
    return postings.filter((F.col("business_type") == "Direct") & (F.col("charge_group") == "Premium"))


def written_premium(postings: DataFrame, jobs: DataFrame) -> DataFrame:
    """Direct premium charges summed by accounting date, job, item and coverage."""
    p = direct_premium(postings).withColumn("accounting_date", F.coalesce(F.col("written_date"), F.to_date("posted_ts")))
    keys = ["accounting_date", "job_id", "fixed_id", "coverage_code"]
    sums = p.groupBy(*keys).agg(F.sum(F.col("amount").cast(MONEY)).cast(MONEY).alias("written_premium"), F.count(F.lit(1)).alias("n_postings"))
    policy_of_job = jobs.groupBy("job_id").agg(F.max("policy_number").alias("policy_number"))
    return sums.join(policy_of_job, "job_id", "left").select(*keys, "policy_number", "written_premium", "n_postings")


def earned_premium(postings: DataFrame, as_of: dt.date) -> DataFrame:
    """Earned part of each direct premium posting, pro rata over its term and clamped to it."""
    term = F.datediff(F.col("expiration_date"), F.col("effective_date"))
    elapsed = F.greatest(F.lit(0), F.least(F.datediff(F.lit(as_of), F.col("effective_date")), term))
    earned = F.when(F.col("expiration_date").isNull(), F.lit(None)).when(term == 0, F.lit(0)).otherwise(
        F.round(F.col("amount").cast(MONEY) * elapsed / term.cast("decimal(10,0)"), 2)
    )
    return direct_premium(postings).select(
        "posting_id", term.cast("int").alias("term_days"), elapsed.cast("int").alias("elapsed_days"),
        earned.cast("decimal(18,2)").alias("earned_amount"),
    )


def policy_counts(jobs: DataFrame) -> DataFrame:
    """Signed counts: new terms +1, cancellations -1, changes 0, by product and close month."""
    v = bound_versions(jobs).filter(F.col("job_close_date").isNotNull())
    sign = F.when(F.col("tran_type") == "Cancellation", -1).when(F.col("tran_type") == "PolicyChange", 0).otherwise(1)
    return v.groupBy("product_code", F.trunc("job_close_date", "month").alias("close_month")).agg(
        F.sum(sign).cast("bigint").alias("policy_count"), F.count(F.lit(1)).alias("n_jobs")
    )


def product_risk_spine(versions: DataFrame, slices: DataFrame) -> DataFrame:
    """One row per bound version and item in effect; versions without items keep one row."""
    items = effective_items(versions, slices).select("job_id", "fixed_id", "slice_id")
    return versions.select("job_id", "product_code").join(items, "job_id", "left")


def month_ends(year: int) -> list[dt.datetime]:
    """The last day of each month of ``year``, at midnight."""
    return [dt.datetime(year + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1) for month in range(1, 13)]


def item_inforce(versions: DataFrame, slices: DataFrame, postings: DataFrame, at: list[dt.datetime]) -> DataFrame:
    """Insured items of the terms in force at each time of ``at``, with their limit and premium.

    The version of a term at a time is the last one that has taken effect by then. Only scheduled items have a limit.
    Every row is multiplied by the times it counts at and then reduced per key, so no range join is needed.
    """
    times = F.array(*[F.lit(t).cast("timestamp_ntz") for t in at])
    term = ["month_end", "policy_number", "term_number"]
    since = F.explode(F.filter(times, lambda e: e >= F.col("trans_eff_date"))).alias("month_end")
    effective = versions.select("policy_number", "term_number", "model_number", "job_id", "tran_type", "period_eff_date", "period_end_date", since)
    last = top_by_struct(effective, term, [F.col("model_number"), F.col("job_id")], ["job_id", "tran_type", "period_eff_date", "period_end_date"])
    e = F.col("month_end")
    inforce = last.where((F.col("period_eff_date") <= e) & (e < F.col("period_end_date")) & ~F.coalesce(F.col("tran_type") == "Cancellation", F.lit(False)))

    kept = slices.where("is_inactive = 0").select(
        F.col("branch_id").alias("job_id"), "fixed_id", "slice_id", "effective_date", "expiration_date", "item_class", "risk_state",
        F.when(F.col("coverage_type_code") == "SCH", F.col("item_limit").cast(MONEY)).otherwise(F.lit(0).cast(MONEY)).alias("item_limit"),
    )
    insured = inforce.join(kept, "job_id").where(in_effect_at(e)).withColumn("starts", slice_start())
    items = top_by_struct(insured, [*term, "job_id", "fixed_id"], [F.col("starts"), F.col("slice_id")], ["item_class", "risk_state", "item_limit"])

    charged = F.filter(times, lambda t: (t >= F.col("trans_eff_date")) & (t >= F.col("effective_date")) & (t < F.col("expiration_date")))
    premium = (
        direct_premium(postings).where("fixed_id is not null").select("job_id", "fixed_id", "effective_date", "expiration_date", "amount")
        .join(versions.select("job_id", "policy_number", "term_number", "trans_eff_date"), "job_id")
        .select("policy_number", "term_number", "fixed_id", "amount", F.explode(charged).alias("month_end"))
        .groupBy(*term, "fixed_id").agg(F.sum(F.col("amount").cast(MONEY)).cast(MONEY).alias("premium_inforce"))
    )
    return items.join(premium, [*term, "fixed_id"], "left").select(
        e.cast("date").alias("month_end"), "policy_number", "term_number", "fixed_id", "job_id", "item_class", "risk_state", "item_limit",
        F.coalesce("premium_inforce", F.lit(0).cast(MONEY)).alias("premium_inforce"),
    )


def policy_retention(jobs: DataFrame) -> DataFrame:
    """Terms that have run out by the newest snapshot, per product and month: cancelled, renewed and the share renewed.

    The last version of a term says whether it was cancelled; a bound version of the next term makes it renewed.
    """
    terms = top_by_struct(
        bound_versions(jobs), ["policy_number", "term_number", "bq_load_date"], [F.col("model_number"), F.col("job_id")], ["product_code", "tran_type", "period_end_date"]
    )
    following = terms.select("policy_number", (F.col("term_number") - 1).alias("term_number"), F.lit(True).alias("followed"))
    ended = terms.where(F.to_date("period_end_date") <= F.col("bq_load_date")).join(following, ["policy_number", "term_number"], "left")
    cancelled = F.coalesce(F.col("tran_type") == "Cancellation", F.lit(False))
    counts = ended.groupBy("product_code", F.trunc("period_end_date", "month").alias("expiry_month")).agg(
        F.count(F.lit(1)).alias("terms"), F.count_if(cancelled).alias("cancelled"), F.count_if(~cancelled & F.col("followed")).alias("renewed")
    )
    return counts.withColumn("retention_rate", F.try_divide(F.col("renewed").cast("double"), F.col("terms") - F.col("cancelled")))


def allocate_premium(versions: DataFrame, slices: DataFrame, postings: DataFrame) -> DataFrame:
    """Share each version's direct premium among its items in effect by insured limit."""
    items = effective_items(versions, slices).select("job_id", "fixed_id", F.col("item_limit").cast("double").alias("item_limit"))
    totals = direct_premium(postings).groupBy("job_id").agg(F.sum("amount").cast("double").alias("total"))
    w = Window.partitionBy("job_id")
    limit_sum = F.sum("item_limit").over(w)
    share = F.when(limit_sum == 0, F.lit(0.0)).otherwise(F.col("item_limit") / limit_sum)
    return (
        items.join(totals, "job_id", "left")
        .withColumn("share", share)
        .select("job_id", "fixed_id", "item_limit", "share", (F.coalesce(F.col("total"), F.lit(0.0)) * F.col("share")).alias("allocated_premium"))
    )


def inforce_summary(jobs: DataFrame, year: int = 2024, new_business_days: int = 15) -> DataFrame:
    """Monthly in-force counts by product, split into new business and renewal terms."""
    v = bound_versions(jobs)
    first = Window.partitionBy("policy_number", "term_number").orderBy("model_number", "job_id")
    terms = (
        v.withColumn("_n", F.row_number().over(first)).filter("_n = 1")
        .select("policy_number", "term_number", "product_code", "period_eff_date", "period_end_date", "original_eff_date")
    )
    cancels = (
        v.filter((F.col("tran_type") == "Cancellation") & F.col("cancel_eff_date").isNotNull())
        .groupBy("policy_number", "term_number").agg(F.min("cancel_eff_date").alias("first_cancel"))
    )
    month_ends = F.array(*[F.last_day(F.lit(dt.date(year, m, 1))) for m in range(1, 13)])
    days_since_original = F.coalesce(F.datediff(F.to_date("period_eff_date"), F.to_date("original_eff_date")), F.lit(0))
    e = F.col("month_end").cast("timestamp_ntz")
    live = (
        terms.join(cancels, ["policy_number", "term_number"], "left")
        .withColumn("month_end", F.explode(month_ends))
        .filter((F.col("period_eff_date") <= e) & (e < F.col("period_end_date")))
        .filter(F.col("first_cancel").isNull() | (F.col("first_cancel") > e))
        .withColumn("is_new", days_since_original < new_business_days)
    )
    return live.groupBy("product_code", "month_end").agg(
        F.count_distinct("policy_number").alias("policies_in_force"),
        F.count_if("is_new").alias("new_business"),
        F.count_if(~F.col("is_new")).alias("renewal"),
    )


# --- jobs over the lake tables -------------------------------------------------

EARNED_AS_OF = dt.date(2024, 6, 30)


def _jobs(spark, d):
    return read_table(spark, d, "policy_jobs")


def run_latest_policy_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_policy_snapshot(_jobs(spark, tables_dir))


def run_policy_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return policy_transactions(_jobs(spark, tables_dir))


def run_risk_item_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk_item_slices(bound_versions(_jobs(spark, tables_dir)), read_table(spark, tables_dir, "item_slices"))


def run_premium_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return premium_ledger(read_table(spark, tables_dir, "premium_postings"), _jobs(spark, tables_dir), read_table(spark, tables_dir, "item_slices"))


def run_coverage_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    slices = read_table(spark, tables_dir, "item_slices")
    return coverage_attributes(read_table(spark, tables_dir, "premium_postings"), bound_versions(_jobs(spark, tables_dir)), slices)


def run_ceded_premium_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ceded_premium_ledger(read_table(spark, tables_dir, "premium_postings"))


def run_written_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written_premium(read_table(spark, tables_dir, "premium_postings"), _jobs(spark, tables_dir))


def run_earned_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return earned_premium(read_table(spark, tables_dir, "premium_postings"), EARNED_AS_OF)


def run_policy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return policy_counts(_jobs(spark, tables_dir))


def run_product_risk_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_risk_spine(bound_versions(_jobs(spark, tables_dir)), read_table(spark, tables_dir, "item_slices"))


def run_allocate_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allocate_premium(
        bound_versions(_jobs(spark, tables_dir)), read_table(spark, tables_dir, "item_slices"), read_table(spark, tables_dir, "premium_postings")
    )


def run_inforce_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inforce_summary(_jobs(spark, tables_dir))


def service_plan_claims(repairs: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per service-plan repair, tied to its sale and to the original sale.

    ``sales`` holds (sale_id, original_sale_id, plan_price, liability_limit); a
    renewal or transfer points at its original sale. ``repairs`` holds (repair_id,
    sale_id, repair_date, cost). Repairs of one original sale draw down its limit in
    date order; ``limit_used_up`` marks the repair that reaches it and every later one.
    """
    s = sales.select("sale_id", F.coalesce("original_sale_id", "sale_id").alias("original_sale_id"), "plan_price")
    limits = sales.select(F.col("sale_id").alias("original_sale_id"), "liability_limit")
    r = repairs.join(s, "sale_id", "left").join(limits, "original_sale_id", "left")
    w = Window.partitionBy("original_sale_id").orderBy("repair_date", "repair_id").rowsBetween(Window.unboundedPreceding, 0)
    used = F.sum("cost").over(w)
    return r.select("repair_id", "sale_id", "original_sale_id", "repair_date", "cost", "plan_price", "liability_limit",
                    used.alias("limit_used"), F.coalesce(used >= F.col("liability_limit"), F.lit(False)).alias("limit_used_up"))


def priority_rank(df: DataFrame, keys: list[str], status_col: str, priorities: list[str], order: list[Column]) -> DataFrame:
    """Rank versions per key by a status precedence list (earlier wins), then by ``order``; ties share a rank."""
    pos = F.array_position(F.array(*[F.lit(p) for p in priorities]), F.col(status_col))
    precedence = F.when(F.coalesce(pos, F.lit(0)) == 0, F.lit(len(priorities) + 1)).otherwise(pos)
    w = Window.partitionBy(*keys).orderBy(precedence, *order)
    return df.withColumn("priority_rank", F.dense_rank().over(w))


def amount_due(invoices: DataFrame, as_of, key: str = "account_number") -> DataFrame:
    """Amount due per key: the next invoice due on or after ``as_of``, else the latest past-due one, else the latest invoice.

    ``invoices`` holds (key, invoice_id, due_date, amount, is_paid).
    """
    day = F.lit(as_of)
    next_due = (F.col("due_date") >= day) & ~F.coalesce(F.col("is_paid"), F.lit(False))
    past_due = (F.col("due_date") < day) & ~F.coalesce(F.col("is_paid"), F.lit(False))
    tier = F.when(next_due, 0).when(past_due, 1).otherwise(2)
    order = F.when(next_due, F.unix_date("due_date")).otherwise(-F.unix_date("due_date"))
    best = invoices.groupBy(key).agg(F.min_by(F.struct("invoice_id", "due_date", "amount"), F.struct(tier, order, F.col("invoice_id"))).alias("_b"))
    return best.select(key, F.col("_b.invoice_id").alias("invoice_id"), F.col("_b.due_date").alias("due_date"), F.col("_b.amount").alias("amount_due"))


POLICY_FEED_COLUMNS = ["job_id", "policy_number", "account_number", "tran_type", "term_number", "model_number", "transaction_status",
                       "product_code", "period_eff_date", "period_end_date", "trans_eff_date", "job_close_date"]


def policy_delta_feed(jobs: DataFrame) -> DataFrame:
    """Policy versions of the newest snapshot that are new or changed since the previous snapshot.

    Both snapshots are projected to the feed columns (copies once) and compared on
    every column, nulls equal; versions that disappeared are not sent.
    """
    days = [r[0] for r in jobs.select("bq_load_date").distinct().orderBy(F.col("bq_load_date").desc()).limit(2).collect()]
    today = jobs.filter(F.col("bq_load_date") == F.lit(days[0])).select(*POLICY_FEED_COLUMNS).distinct()
    if len(days) < 2:
        return today
    yesterday = jobs.filter(F.col("bq_load_date") == F.lit(days[1])).select(*POLICY_FEED_COLUMNS).distinct()
    return today.subtract(yesterday)


def run_policy_delta_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return policy_delta_feed(_jobs(spark, tables_dir))


#: Year whose month ends the in-force list reports.
INFORCE_YEAR = 2024


def run_item_inforce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The in-force list, each month end stored as its own partition."""
    jobs, slices, postings = (read_table(spark, tables_dir, name) for name in ("policy_jobs", "item_slices", "premium_postings"))
    listed = item_inforce(bound_versions(jobs), slices, postings, month_ends(INFORCE_YEAR))
    path = work_dir(spark, "item_inforce")
    write_partitioned(listed, path, ["month_end"])
    return spark.read.schema(listed.schema).parquet(path).select(listed.columns)


def run_policy_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return policy_retention(read_table(spark, tables_dir, "policy_jobs"))

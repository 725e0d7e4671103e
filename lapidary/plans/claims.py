"""Claim financials: per-line measures, ledger labels, triangles and claim facts.

A claim line moves money in one of four buckets: the case reserve, payments,
the recovery reserve (salvage or subrogation expected) and recoveries received.
Triangles then aggregate those movements by accident year and evaluation month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapidary.operators.relational import densify_months, drop_copies, month_sequence, month_start, newest_value
from lapidary.session import ensure_checkpoint_dir, work_dir
from lapidary.sources.segments import SegmentTable
from lapidary.sources.tables import read_table
from lapidary.plans.policy import bound_versions, newest_snapshot

MONEY = "decimal(38,9)"

#: Cost types of the claim system and the cost class each one reports under.
COST_CLASSES = {"ClaimCost": "loss", "DCC": "dcc", "AO": "ao"}

#: Claim contact roles that get a column of their own.
CONTACT_ROLES = ["claimant", "reporter", "adjuster", "insured", "jeweler", "vendor"]

#: Loss causes that make a claim a theft or lost-item claim.
THEFT_CAUSES = ["theft", "crime", "robbery", "lost", "mysterious"]


def accounting_ts(status: str = "line_status") -> F.Column:
    """Voided and stopped lines are booked at creation; others at their accounting date."""
    return (
        F.when(F.col(status).isin("voided", "stopped"), F.col("created_ts"))
        .otherwise(F.coalesce(F.col("accounting_date"), F.col("created_ts")))
    )


def line_movements(lines: DataFrame) -> DataFrame:
    """``lines`` with the amount each one moves in the four buckets, whatever the business type of its claim."""
    zero = F.lit(0).cast(MONEY)
    amt = F.col("amount").cast(MONEY)
    tt = F.col("transaction_type")
    eroding = F.coalesce(F.col("does_not_erode_reserves"), F.lit(False)) == F.lit(False)
    return lines.withColumns({
        "reserve": F.when(tt == "Reserve", amt).when((tt == "Payment") & eroding, -amt).otherwise(zero),
        "paid": F.when(tt == "Payment", amt).otherwise(zero),
        "recovery_reserve": F.when(tt == "RecoveryReserve", amt).when(tt == "Recovery", -amt).otherwise(zero),
        "recovered": F.when(tt == "Recovery", amt).otherwise(zero),
    })


def claim_measures(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Split each distinct claim line into reserve, paid, recovery-reserve and recovered.

    An eroding payment lowers the reserve by its amount and a recovery lowers the
    recovery reserve. Ceded claims carry no recovery buckets. The header join keeps
    only lines whose claim is known and brings the claim's business type along.
    """
    zero = F.lit(0).cast(MONEY)
    ceded = F.col("business_type") == "Ceded"
    cost_class = F.create_map(*[F.lit(x) for kv in COST_CLASSES.items() for x in kv])[F.col("cost_type")]
    hdr = headers.select("claim_number", "business_type", "product_code", F.col("loss_date").alias("claim_loss_date"), "fixed_id", "policy_number")
    return (
        line_movements(drop_copies(lines, ["line_id"]))
        .join(hdr, "claim_number", "inner")
        .select(
            "line_id",
            "claim_number",
            cost_class.alias("cost_class"),
            accounting_ts().alias("accounting_ts"),
            "reserve",
            "paid",
            F.when(ceded, zero).otherwise(F.col("recovery_reserve")).alias("recovery_reserve"),
            F.when(ceded, zero).otherwise(F.col("recovered")).alias("recovered"),
            "business_type",
            "product_code",
            "claim_loss_date",
            "fixed_id",
            "policy_number",
            F.col("loss_date").alias("line_loss_date"),
        )
    )


MEASURE_COLUMNS = ["line_id", "claim_number", "cost_class", "accounting_ts", "reserve", "paid", "recovery_reserve", "recovered"]


def claim_ledger_labels(lines: DataFrame) -> DataFrame:
    """Label lines Original, Onset or Offset, and Move or Reversal, with the booking time.

    A reversal offsets exactly the referenced line's amount; an offset whose
    referenced line is unknown is a move. The self-join is on line id, an equi-join.
    """
    ln = drop_copies(lines, ["line_id"])
    ref = ln.select(F.col("line_id").alias("offset_of_line_id"), F.col("amount").alias("_ref_amount"))
    return (
        ln.join(ref, "offset_of_line_id", "left")
        .select(
            "line_id",
            "claim_number",
            F.when(F.col("offset_of_line_id").isNull(), "Original")
            .when(F.col("is_onset"), "Onset")
            .otherwise("Offset")
            .alias("line_type"),
            F.when(F.col("offset_of_line_id").isNull(), F.lit(None).cast("string"))
            .when(F.col("_ref_amount").isNotNull() & (F.col("amount") == -F.col("_ref_amount")), "Reversal")
            .otherwise("Move")
            .alias("move_type"),
            accounting_ts().alias("accounting_ts"),
        )
    )


def _direct_loss(measures: DataFrame) -> DataFrame:
    return measures.filter((F.col("cost_class") == "loss") & (F.col("business_type") == "Direct"))


def loss_triangle(measures: DataFrame, as_of: dt.date, pool_before: int = 2015) -> DataFrame:
    """Accident year by evaluation month: the month's movements and the reserve at month end.

    Lines are first reduced to one row per (product, accident year, month) with a
    partially aggregated group-by; only that small result is densified and run
    through the cumulative window, whose partitions are (product, accident year).
    """
    last_month = as_of.replace(day=1)
    ts_limit = F.lit(as_of + dt.timedelta(days=1)).cast("timestamp_ntz")
    base = (
        _direct_loss(measures)
        .filter(F.col("accounting_ts") < ts_limit)
        .withColumn("accident_year", F.greatest(F.year("claim_loss_date"), F.lit(pool_before)).cast("int"))
        .withColumn("eval_month", month_start(F.col("accounting_ts")))
    )
    monthly = base.groupBy("product_code", "accident_year", "eval_month").agg(
        F.sum("paid").alias("paid"),
        F.sum("recovered").alias("recoveries"),
        F.sum("reserve").alias("reserve_move"),
        F.sum("recovery_reserve").alias("recovery_reserve_move"),
    )
    dense = densify_months(monthly, ["product_code", "accident_year"], "eval_month", last_month, ["paid", "recoveries", "reserve_move", "recovery_reserve_move"])
    cum = Window.partitionBy("product_code", "accident_year").orderBy("eval_month").rowsBetween(Window.unboundedPreceding, 0)
    net = (F.col("paid") - F.col("recoveries")).cast(MONEY)
    return dense.select(
        "product_code",
        "accident_year",
        "eval_month",
        F.col("paid").cast(MONEY).alias("paid"),
        F.col("recoveries").cast(MONEY).alias("recoveries"),
        net.alias("net_paid"),
        (net + F.col("reserve_move") - F.col("recovery_reserve_move")).cast(MONEY).alias("reported"),
        F.sum("reserve_move").over(cum).cast(MONEY).alias("reserve"),
    )


def claim_count_triangle(headers: DataFrame, measures: DataFrame, until: dt.date) -> DataFrame:
    """Claims open at each month end and claims closed in the month, split by paid.

    Work is event based: per claim and month we keep only the month's last status
    and a closed flag, plus the month's net payments. The month spine is built per
    claim and the last status and cumulative paid are carried by windows per claim.
    """
    last_month = until.replace(day=1)
    direct = headers.filter(F.col("business_type") == "Direct")
    entries = direct.select("claim_number", F.explode("status_history").alias("h")).select(
        "claim_number",
        F.col("h.history_id").alias("history_id"),
        F.lower(F.trim(F.col("h.status"))).alias("status"),
        F.col("h.entered_ts").alias("entered_ts"),
    ).filter(F.col("entered_ts").isNotNull())
    status_month = entries.withColumn("m", month_start(F.col("entered_ts"))).filter(F.col("m") <= F.lit(last_month)).groupBy("claim_number", "m").agg(
        F.max_by("status", F.struct("entered_ts", "history_id")).alias("last_status"),
        F.max(F.when(F.col("status") == "closed", True).otherwise(False)).alias("closed_in_month"),
    )
    paid_month = (
        measures.filter(F.col("cost_class") == "loss")
        .withColumn("m", month_start(F.col("accounting_ts")))
        .filter(F.col("m") <= F.lit(last_month))
        .groupBy("claim_number", "m")
        .agg(F.sum(F.col("paid") - F.col("recovered")).alias("net_paid"))
    )
    first_status = status_month.groupBy("claim_number").agg(F.min("m").alias("first_status"))
    first_any = (
        status_month.select("claim_number", "m").unionByName(paid_month.select("claim_number", "m"))
        .join(first_status.select("claim_number"), "claim_number", "left_semi")
        .groupBy("claim_number").agg(F.min("m").alias("first_any"))
    )
    spine = first_any.join(first_status, "claim_number").select(
        "claim_number", "first_status", F.explode(month_sequence(F.col("first_any"), F.lit(last_month))).alias("m")
    )
    w = Window.partitionBy("claim_number").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    per_claim = (
        spine.join(status_month, ["claim_number", "m"], "left")
        .join(paid_month, ["claim_number", "m"], "left")
        .withColumn("status_now", F.last("last_status", ignorenulls=True).over(w))
        .withColumn("cum_paid", F.sum(F.coalesce(F.col("net_paid"), F.lit(0))).over(w))
        .filter(F.col("m") >= F.col("first_status"))
    )
    hdr = direct.select("claim_number", "product_code", F.year("loss_date").cast("int").alias("accident_year"))
    closed = F.coalesce(F.col("closed_in_month"), F.lit(False))
    return (
        per_claim.join(hdr, "claim_number")
        .groupBy("product_code", "accident_year", F.col("m").alias("eval_month"))
        .agg(
            F.count_if(F.col("status_now").isin("open", "reopened")).alias("open_count"),
            F.count_if(closed & (F.col("cum_paid") <= 0)).alias("closed_zero_paid"),
            F.count_if(closed & (F.col("cum_paid") > 0)).alias("closed_with_paid"),
        )
    )


def large_loss_flag(measures: DataFrame, factors: DataFrame) -> DataFrame:
    """Flag claims whose reported loss in their first three months reaches the product threshold."""
    loss = _direct_loss(measures).withColumn("eval_month", month_start(F.col("accounting_ts"))).withColumn(
        "reported", F.col("paid") - F.col("recovered") + F.col("reserve") - F.col("recovery_reserve")
    )
    thresholds = factors.filter((F.col("model_name") == "large_loss") & (F.col("factor_name") == "threshold")).select(
        F.col("level_value").alias("product_code"), F.col("coefficient").alias("threshold")
    )
    firsts = loss.groupBy("claim_number").agg(F.min("eval_month").alias("first_month"))
    per_claim = (
        loss.join(firsts, "claim_number")
        .groupBy("claim_number", "product_code", "first_month")
        .agg(F.sum(F.when(F.col("eval_month") <= F.add_months(F.col("first_month"), 2), F.col("reported")).otherwise(F.lit(0).cast(MONEY))).cast(MONEY).alias("reported_3m"))
    )
    return per_claim.join(thresholds, "product_code", "left").select(
        "claim_number",
        "product_code",
        "first_month",
        "reported_3m",
        "threshold",
        F.coalesce(F.col("reported_3m") >= F.col("threshold"), F.lit(False)).alias("is_large"),
    )


def triangle_facts(measures: DataFrame) -> DataFrame:
    """Paid and reported loss and expense per claim and item, under the latest loss date."""
    net = F.col("paid") - F.col("recovered")
    rep = net + F.col("reserve") - F.col("recovery_reserve")
    is_loss = F.col("cost_class") == "loss"
    is_exp = F.col("cost_class").isin("dcc", "ao")
    zero = F.lit(0).cast(MONEY)

    def total(cond, val):
        return F.coalesce(F.sum(F.when(cond, val)), zero).cast(MONEY)

    return measures.groupBy("claim_number", "fixed_id").agg(
        F.first("policy_number").alias("policy_number"),
        F.max("line_loss_date").alias("loss_date"),
        total(is_loss, net).alias("paid_loss"),
        total(is_loss, rep).alias("reported_loss"),
        total(is_exp, net).alias("paid_expense"),
        total(is_exp, rep).alias("reported_expense"),
    )


def claim_attributes(headers: DataFrame) -> DataFrame:
    """Claim header with the first contact name of each role as its own column."""
    def first_name_of(role: str) -> F.Column:
        match = F.filter("contacts", lambda c: F.lower(F.trim(c["role"])) == role)
        return F.try_element_at(match, F.lit(1))["name"].alias(f"{role}_name")

    cols = [first_name_of(r) for r in CONTACT_ROLES]
    return headers.select("claim_number", "policy_number", "loss_date", F.size("contacts").cast("int").alias("n_contacts"), *cols)


def claim_status_intervals(headers: DataFrame) -> DataFrame:
    """Status events to intervals: each ends one second before the next, the last never."""
    ev = headers.select("claim_number", F.explode("status_history").alias("h")).select(
        "claim_number", "h.history_id", "h.status", "h.entered_ts"
    )
    w = Window.partitionBy("claim_number").orderBy("entered_ts", "history_id")
    forever = F.lit(dt.datetime(9999, 12, 31)).cast("timestamp_ntz")
    return ev.withColumn(
        "ending_ts",
        F.coalesce(F.lead("entered_ts").over(w) - F.expr("INTERVAL 1 SECOND"), forever),
    )


def claim_policy_version(headers: DataFrame, versions: DataFrame, key: str = "claim_number") -> DataFrame:
    """For each claim, named by ``key``, the bound policy version in effect at the loss date (as-of join).

    Equi-join on policy number with the time condition as a residual, then keep the
    latest qualifying version per claim; a left join keeps claims without one.
    """
    v = versions.select(
        "policy_number", "job_id", "term_number", "model_number", "tran_type", "trans_eff_date"
    )
    c = headers.select(key, "policy_number", "loss_date")
    joined = c.join(v, (c.policy_number == v.policy_number) & (v.trans_eff_date <= c.loss_date), "left").drop(v.policy_number)
    w = Window.partitionBy(key).orderBy(
        F.col("trans_eff_date").desc_nulls_last(), F.col("model_number").desc_nulls_last(), F.col("job_id").desc_nulls_last()
    )
    return (
        joined.withColumn("_n", F.row_number().over(w))
        .filter("_n = 1")
        .select(key, "job_id", "term_number", "model_number", "tran_type")
    )


def claims_mart(headers: DataFrame, lines: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per claim with its present status, the policy version at its loss and its money.

    Lines are summed per claim number before they meet the headers, so a claim with very many lines costs no
    skewed join. Claims without lines have sums of zero; ceded claims have no recoveries.
    """
    zero = F.lit(0).cast(MONEY)
    money = line_movements(drop_copies(lines, ["line_id"]))

    def total(value: str, *cost_types: str) -> F.Column:
        counted = F.when(F.col("cost_type").isin(*cost_types), F.col(value)) if cost_types else F.col(value)
        return F.sum(counted).cast(MONEY)

    sums = money.groupBy("claim_number").agg(
        total("reserve").alias("outstanding_reserve"),
        total("paid", "ClaimCost").alias("paid_loss"),
        total("paid", "DCC", "AO").alias("paid_expense"),
        total("recovered").alias("recovered"),
        total("recovery_reserve").alias("recovery_reserve"),
    )
    entered = F.filter("status_history", lambda h: h["entered_ts"].isNotNull())
    latest = F.array_max(F.transform(entered, lambda h: F.struct(h["entered_ts"], h["history_id"], h["status"])))["status"]
    reopened = F.size(F.filter(F.coalesce("status_history", F.array()), lambda h: h["status"] == "Reopened"))
    claims = headers.select("claim_id", "claim_number", "product_code", "business_type", latest.alias("current_status"), reopened.cast("bigint").alias("n_reopened"))
    picked = claim_policy_version(headers, versions, "claim_id").select("claim_id", "job_id")
    ceded = F.coalesce(F.col("business_type") == "Ceded", F.lit(False))
    return claims.join(picked, "claim_id", "left").join(sums, "claim_number", "left").select(
        "claim_id", "claim_number", "product_code", "current_status", "n_reopened", "job_id",
        *[F.coalesce(c, zero).alias(c) for c in ("outstanding_reserve", "paid_loss", "paid_expense")],
        *[F.when(ceded, zero).otherwise(F.coalesce(c, zero)).alias(c) for c in ("recovered", "recovery_reserve")],
    )


def unknown_claim_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, copies once, whose claim has no header."""
    return drop_copies(lines, ["line_id"]).join(headers.select("claim_number"), "claim_number", "left_anti").select(lines.columns)


def build_claims_mart(spark: SparkSession, headers: DataFrame, lines: DataFrame, versions: DataFrame, root: str, load_date: dt.date) -> DataFrame:
    """Publish the claims of a load date, with lines of unknown claims stored beside them as violations.

    A rerun replaces what the same day published before; other days stay as they are. Returns the day's claims.
    """
    day = load_date.isoformat()
    for name, rows in (("violations", unknown_claim_lines(headers, lines)), ("claims", claims_mart(headers, lines, versions))):
        table = SegmentTable(spark, f"{root}/{name}")
        table.append(rows.withColumn("load_date", F.lit(load_date)), tag=day, remove=[path for path, row in table.live().items() if row.tag == day])
    return table.read().filter(F.col("load_date") == F.lit(load_date)).drop("load_date")


# --- jobs over the lake tables -------------------------------------------------

TRIANGLE_AS_OF = dt.date(2024, 12, 31)

#: Before any loss: development is counted from the accident year itself, so no years are pooled.
NO_POOLING = 1


def _measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claim_measures(read_table(spark, tables_dir, "claim_lines"), read_table(spark, tables_dir, "claim_headers"))


def run_claim_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measures(spark, tables_dir).select(*MEASURE_COLUMNS)


def run_claims_mart_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims of the newest load date of the headers."""
    headers, lines = (read_table(spark, tables_dir, name) for name in ("claim_headers", "claim_lines"))
    load_date = newest_value(headers, "bq_load_date") or dt.date.today()
    versions = bound_versions(read_table(spark, tables_dir, "policy_jobs"))
    return build_claims_mart(spark, headers, lines, versions, work_dir(spark, "claims_mart"), load_date)


def run_claim_ledger_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claim_ledger_labels(read_table(spark, tables_dir, "claim_lines"))


def write_triangle(spark: SparkSession, triangle: DataFrame, as_of: dt.date, target: str | None = None) -> DataFrame:
    """Store the triangle partitioned by its as-of month and return the stored table."""
    target = target or work_dir(spark, "loss_triangle")
    (
        triangle.withColumn("as_of_month", F.lit(as_of.strftime("%Y-%m")))
        .write.mode("overwrite")
        .partitionBy("as_of_month")
        .parquet(target)
    )
    return spark.read.parquet(target).filter(F.col("as_of_month") == as_of.strftime("%Y-%m")).drop("as_of_month")


def run_loss_triangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    tri = loss_triangle(_measures(spark, tables_dir), TRIANGLE_AS_OF)
    return write_triangle(spark, tri, TRIANGLE_AS_OF)


def run_claim_count_triangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    headers = read_table(spark, tables_dir, "claim_headers")
    return claim_count_triangle(headers, _measures(spark, tables_dir), TRIANGLE_AS_OF)


def run_large_loss_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return large_loss_flag(_measures(spark, tables_dir), read_table(spark, tables_dir, "model_factors"))


def run_triangle_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triangle_facts(_measures(spark, tables_dir))


def run_claim_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claim_attributes(read_table(spark, tables_dir, "claim_headers"))


def run_claim_status_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claim_status_intervals(read_table(spark, tables_dir, "claim_headers"))


def run_claim_policy_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claim_policy_version(read_table(spark, tables_dir, "claim_headers"), bound_versions(read_table(spark, tables_dir, "policy_jobs")))


def loss_ratio(measures: DataFrame, postings: DataFrame, jobs: DataFrame) -> DataFrame:
    """Incurred direct losses over written direct premium, per product and calendar year.

    Incurred loss is paid minus recovered plus the reserve and recovery-reserve
    movements of direct loss lines, dated by their accounting time. Written premium
    is direct premium charges dated by written date (else posting date), with the
    product of the job's newest snapshot. Both sides are reduced by (product, year)
    before they meet, so the join is tiny.
    """
    incurred = (
        _direct_loss(measures)
        .groupBy("product_code", F.year("accounting_ts").alias("year"))
        .agg(F.sum(F.col("paid") - F.col("recovered") + F.col("reserve") - F.col("recovery_reserve")).cast(MONEY).alias("incurred_loss"))
    )
    products = drop_copies(newest_snapshot(jobs), ["bq_load_date", "job_id"]).select("job_id", "product_code")
    premium = (
        postings.filter((F.col("business_type") == "Direct") & (F.col("charge_group") == "Premium"))
        .join(products, "job_id", "inner")
        .groupBy("product_code", F.year(F.coalesce("written_date", F.to_date("posted_ts"))).alias("year"))
        .agg(F.sum("amount").cast(MONEY).alias("written_premium"))
    )
    zero = F.lit(0).cast(MONEY)
    both = premium.join(incurred, ["product_code", "year"], "full")
    w, i = F.coalesce("written_premium", zero), F.coalesce("incurred_loss", zero)
    return both.select("product_code", F.col("year").cast("int").alias("year"), w.alias("written_premium"), i.alias("incurred_loss"),
                       F.when(w != 0, i.cast("double") / w.cast("double")).alias("loss_ratio"))


def run_loss_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loss_ratio(_measures(spark, tables_dir), read_table(spark, tables_dir, "premium_postings"), read_table(spark, tables_dir, "policy_jobs"))


def development_factors(triangle: DataFrame, as_of: dt.date) -> DataFrame:
    """Volume-weighted age-to-age factors of cumulative reported loss, per product.

    Development year k of accident year a ends in December of year a + k - 1 (the
    last year ends at ``as_of``). Cumulative reported loss C(a, k) sums the
    triangle's monthly reported movements through that point; the factor from k to
    k + 1 is sum C(a, k + 1) / sum C(a, k) over accident years that have both.
    The triangle is already reduced to (product, accident year, month), so this is
    a small aggregate.
    """
    dev = triangle.withColumn("dev_year", (F.year("eval_month") - F.col("accident_year") + 1).cast("int")).filter(F.col("dev_year") >= 1)
    per_year = dev.groupBy("product_code", "accident_year", "dev_year").agg(F.sum("reported").alias("_move"))
    w = Window.partitionBy("product_code", "accident_year").orderBy("dev_year").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_year.withColumn("cumulative", F.sum("_move").over(w))
    nxt = cum.select("product_code", "accident_year", (F.col("dev_year") - 1).alias("dev_year"), F.col("cumulative").alias("_next"))
    pairs = cum.join(nxt, ["product_code", "accident_year", "dev_year"], "inner")
    agg = pairs.groupBy("product_code", F.col("dev_year").alias("dev_year_from")).agg(
        F.sum("cumulative").alias("_from"), F.sum("_next").alias("_to"), F.count(F.lit(1)).alias("n_accident_years")
    )
    return agg.select("product_code", "dev_year_from", (F.col("dev_year_from") + 1).alias("dev_year_to"),
                      F.when(F.col("_from") != 0, F.col("_to").cast("double") / F.col("_from").cast("double")).alias("factor"), "n_accident_years")


def run_development_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return development_factors(loss_triangle(_measures(spark, tables_dir), TRIANGLE_AS_OF, NO_POOLING), TRIANGLE_AS_OF)


def reserve_adequacy(triangle: DataFrame, factors: DataFrame, as_of: dt.date) -> DataFrame:
    """Chain-ladder ultimate loss and reserve need per product and accident year.

    The cumulative development factor of development year k is the product of the
    age-to-age factors from k onward (1 beyond the last known factor). Ultimate =
    reported to date x that factor; IBNR = ultimate - reported; the indicated
    reserve is ultimate - net paid to date, compared with the reserve carried at
    ``as_of`` (case reserve at the triangle's last month).
    """
    last_month = as_of.replace(day=1)
    totals = triangle.groupBy("product_code", "accident_year").agg(
        F.sum("reported").alias("reported_to_date"), F.sum("net_paid").alias("paid_to_date"),
        F.max_by("reserve", "eval_month").alias("carried_reserve"),
    ).withColumn("dev_year", (F.lit(last_month.year) - F.col("accident_year") + 1).cast("int"))
    ln = F.log(F.when(F.col("factor") > 0, F.col("factor")))
    w = Window.partitionBy("product_code").orderBy(F.col("dev_year_from").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cdf = factors.select("product_code", "dev_year_from", F.exp(F.sum(ln).over(w)).alias("cdf"), F.max(F.col("factor") <= 0).over(w).alias("_bad"))
    cdf = cdf.select("product_code", F.col("dev_year_from").alias("dev_year"), F.when(~F.col("_bad"), F.col("cdf")).alias("cdf"))
    j = totals.join(cdf, ["product_code", "dev_year"], "left")
    # beyond the last factor the triangle is taken as fully developed
    last = factors.groupBy("product_code").agg(F.max("dev_year_from").alias("_last"))
    j = j.join(last, "product_code", "left").withColumn(
        "cdf", F.when(F.col("cdf").isNotNull(), F.col("cdf")).when(F.col("_last").isNull() | (F.col("dev_year") > F.col("_last")), F.lit(1.0))
    )
    rep, paid = F.col("reported_to_date").cast("double"), F.col("paid_to_date").cast("double")
    ult = rep * F.col("cdf")
    return j.select(
        "product_code", "accident_year", "dev_year", F.col("reported_to_date").cast(MONEY).alias("reported_to_date"),
        F.col("paid_to_date").cast(MONEY).alias("paid_to_date"), F.col("carried_reserve").cast(MONEY).alias("carried_reserve"),
        "cdf", ult.alias("ultimate"), (ult - rep).alias("ibnr"), (ult - paid - F.col("carried_reserve").cast("double")).alias("reserve_gap"),
    )


def run_reserve_adequacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    tri = loss_triangle(_measures(spark, tables_dir), TRIANGLE_AS_OF, NO_POOLING).checkpoint()
    return reserve_adequacy(tri, development_factors(tri, TRIANGLE_AS_OF), TRIANGLE_AS_OF)

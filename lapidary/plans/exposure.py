"""Exposure: calendar-year and policy-year intervals, the effective-date timeline, risk days.

Every rule works per policy term (or per item within a term) with windows ordered
by version. A term holds a handful of versions, so these windows partition on a
high-cardinality key and never gather a large group in one task.

Conventions used below, for the bound versions of one policy term in version
order (``model_number``, then ``job_id``):

* ``eff``       the date the version takes effect (``trans_eff_date``);
* ``close``     the date it was processed (``job_close_date``; ``eff`` when missing);
* ``close_beg`` the later of the two: exposure on the processing clock starts there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapidary.plans.claims import claim_measures
from lapidary.plans.policy import bound_versions, effective_items
from lapidary.sources.tables import read_table

EXPOSURE_AS_OF = dt.date(2024, 12, 31)
TERM = ["policy_number", "term_number"]

CANCEL, CHANGE, REINSTATE = "Cancellation", "PolicyChange", "Reinstatement"


def _term_window() -> Window:
    return Window.partitionBy(*TERM).orderBy("model_number", "job_id")


def term_versions(jobs: DataFrame) -> DataFrame:
    v = bound_versions(jobs).select(
        "job_id", "policy_number", "account_number", "term_number", "model_number", "tran_type", "product_code",
        F.to_date("trans_eff_date").alias("eff"), F.to_date("job_close_date").alias("close"), F.to_date("cancel_eff_date").alias("cancel_eff"),
        F.to_date("period_eff_date").alias("period_start"), F.to_date("period_end_date").alias("period_end"),
    )
    return v.withColumn("close", F.coalesce("close", "eff")).withColumn("close_beg", F.greatest("eff", "close"))


def transaction_exposure(jobs: DataFrame, as_of: dt.date = EXPOSURE_AS_OF) -> DataFrame:
    """Calendar-year (CY) and policy-year (PY) exposure interval of each bound version.

    1. CY begin is ``eff`` for the first version, a reinstatement or a cancellation,
       otherwise ``close_beg``. CY end is ``close_beg`` for a cancellation, otherwise
       the next version's ``close_beg``, else the period end.
    2. A repeated cancellation (a cancellation while already cancelled) covers only
       the days from its own date back to the earlier cancellation's date. A change
       has zero length when it closed after the period, falls on a cancelled policy,
       or is overtaken (the next version starts no later than it).
    3. A change or cancellation is out of sequence when it follows a change and both
       its ``eff`` and ``close`` precede that change's ``eff``; it cuts the CY end of
       every earlier version back to its own ``close_beg``, never below their begin.
    4. PY starts at the CY begin and ends at the earlier of the CY end and the
       governing cancellation (the term's last cancellation not followed by a
       reinstatement); a cancellation's own PY interval is empty.
    5. Ends are capped at the period end; the CY multiplier is -1 for a
       cancellation, else +1; days are length times multiplier.
    6. A term is active on ``as_of`` when the multipliers of the CY intervals that
       contain it (both ends inclusive) sum to 1 or more.
    """
    w = _term_window()
    after = w.rowsBetween(1, Window.unboundedFollowing)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    v = term_versions(jobs)
    is_cancel = F.col("tran_type") == CANCEL
    is_change = F.col("tran_type") == CHANGE
    v = (
        v.withColumn("_n", F.row_number().over(w))
        .withColumn("_next_close_beg", F.lead("close_beg").over(w))
        .withColumn("_prev_type", F.lag("tran_type").over(w))
        .withColumn("_prev_eff", F.lag("eff").over(w))
        # status before this version: the latest cancellation or reinstatement so far
        .withColumn("_last_status", F.last(F.when(F.col("tran_type").isin(CANCEL, REINSTATE), F.struct("tran_type", "eff")), True).over(before))
    )
    cancelled_before = F.coalesce(F.col("_last_status.tran_type") == CANCEL, F.lit(False))
    begin = F.when((F.col("_n") == 1) | F.col("tran_type").isin(REINSTATE, CANCEL), F.col("eff")).otherwise(F.col("close_beg"))
    end = F.when(is_cancel, F.col("close_beg")).otherwise(F.coalesce(F.col("_next_close_beg"), F.col("period_end")))
    v = v.withColumn("cy_begin", begin).withColumn("cy_end", end)
    # 2. repeated cancellation and zero-length changes
    repeated = is_cancel & cancelled_before
    earlier_cancel = F.col("_last_status.eff")
    v = v.withColumn("cy_begin", F.when(repeated, F.least("eff", earlier_cancel)).otherwise(F.col("cy_begin"))).withColumn(
        "cy_end", F.when(repeated, earlier_cancel).otherwise(F.col("cy_end"))
    )
    overtaken = F.coalesce(F.col("_next_close_beg") <= F.col("close_beg"), F.lit(False))
    dead_change = is_change & ((F.col("close") > F.col("period_end")) | cancelled_before | overtaken)
    v = v.withColumn("cy_end", F.when(dead_change, F.col("cy_begin")).otherwise(F.col("cy_end")))
    # 3. out-of-sequence versions cut earlier CY ends back
    oos = (is_change | is_cancel) & (F.col("_prev_type") == CHANGE) & (F.col("eff") < F.col("_prev_eff")) & (F.col("close") < F.col("_prev_eff"))
    v = v.withColumn("out_of_sequence", F.coalesce(oos, F.lit(False)))
    cut = F.min(F.when(F.col("out_of_sequence"), F.col("close_beg"))).over(after)
    v = v.withColumn("cy_end", F.when(cut.isNotNull(), F.greatest(F.col("cy_begin"), F.least(F.col("cy_end"), cut))).otherwise(F.col("cy_end")))
    # 4. policy-year interval
    term_w = Window.partitionBy(*TERM)
    governing = F.last(F.when(F.col("tran_type").isin(CANCEL, REINSTATE), F.struct("tran_type", "eff")), True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    v = v.withColumn("_gov", F.when(governing["tran_type"] == CANCEL, governing["eff"]))
    py_end = F.when(is_cancel, F.col("cy_begin")).otherwise(F.least(F.col("cy_end"), F.coalesce(F.col("_gov"), F.col("period_end"))))
    v = v.withColumn("py_begin", F.col("cy_begin")).withColumn("py_end", F.greatest(F.col("cy_begin"), py_end))
    # 5. caps, multipliers and days
    for c in ["cy_begin", "cy_end", "py_begin", "py_end"]:
        v = v.withColumn(c, F.least(F.col(c), F.col("period_end")))
    v = v.withColumn("cy_end", F.greatest("cy_begin", "cy_end")).withColumn("py_end", F.greatest("py_begin", "py_end"))
    v = v.withColumn("multiplier", F.when(is_cancel, F.lit(-1)).otherwise(F.lit(1)))
    v = v.withColumn("cy_days", F.datediff("cy_end", "cy_begin") * F.col("multiplier")).withColumn("py_days", F.datediff("py_end", "py_begin"))
    # 6. active flag per term
    today = F.lit(as_of)
    covering = F.when((F.col("cy_begin") <= today) & (today <= F.col("cy_end")), F.col("multiplier")).otherwise(F.lit(0))
    v = v.withColumn("is_active", F.sum(covering).over(term_w) >= 1)
    return v.select(
        "job_id", "policy_number", "term_number", "model_number", "tran_type", "product_code", "period_start", "period_end",
        "cy_begin", "cy_end", "py_begin", "py_end", "multiplier", "cy_days", "py_days", "out_of_sequence", "is_active",
    )


def exposure_checks(exposure: DataFrame) -> DataFrame:
    """Exposure rows violating the invariants; no rows means the checks pass.

    * ``end_before_begin``: a CY or PY interval ends before it begins;
    * ``exceeds_term``: an interval is longer than the policy period;
    * ``cy_py_mismatch``: per term, total CY days differ from total PY days.
    """
    term_days = F.datediff("period_end", "period_start")
    row_checks = exposure.select(
        "policy_number", "term_number", "job_id",
        F.when((F.col("cy_end") < F.col("cy_begin")) | (F.col("py_end") < F.col("py_begin")), F.lit("end_before_begin")).alias("c1"),
        F.when((F.abs("cy_days") > term_days) | (F.col("py_days") > term_days), F.lit("exceeds_term")).alias("c2"),
    )
    per_row = row_checks.select("policy_number", "term_number", "job_id", F.explode(F.array_compact(F.array("c1", "c2"))).alias("check_name"))
    per_row = per_row.withColumn("detail", F.lit(None).cast("string"))
    totals = exposure.groupBy(*TERM).agg(F.sum("cy_days").alias("cy"), F.sum("py_days").alias("py")).filter(F.col("cy") != F.col("py"))
    per_term = totals.select(*TERM, F.lit(None).cast("bigint").alias("job_id"), F.lit("cy_py_mismatch").alias("check_name"),
                             F.format_string("cy=%d py=%d", "cy", "py").alias("detail"))
    return per_row.unionByName(per_term)


def policy_timeline(jobs: DataFrame) -> DataFrame:
    """Begin and end of each bound version on the effective-date clock alone.

    1. A change made on a cancelled policy moves just before that cancellation and
       begins no later than it.
    2. A run of consecutive cancellations all take the run's earliest date.
    3. Cancel, reinstate, cancel (changes in between allowed): when the last
       cancellation is dated before both the first cancellation and the
       reinstatement, the whole run takes the last cancellation's date.
    4. A run of changes right before a cancellation begins no later than it.
    5. Versions are re-sorted by begin, then by version, with the changes of rule 1 just
       before their cancellation; each ends where the next begins, the last at the
       period end; a cancellation has zero length.
    Runs of any length are handled (windows, not unrolled self-joins).
    """
    w = _term_window()
    after = w.rowsBetween(1, Window.unboundedFollowing)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    v = term_versions(jobs)
    is_cancel = F.col("tran_type") == CANCEL
    is_change = F.col("tran_type") == CHANGE
    # segments: a new segment whenever the transaction type changes
    v = v.withColumn("_seg", F.sum(F.when(F.lag("tran_type").over(w).eqNullSafe(F.col("tran_type")), 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    seg_w = Window.partitionBy(*TERM, "_seg")
    begin = F.when(is_cancel, F.min("eff").over(seg_w)).otherwise(F.col("eff"))  # rule 2
    v = v.withColumn("begin", begin)
    next_non_change = F.first(F.when(~is_change, F.struct("tran_type", "begin")), True).over(after)
    prev_non_change = F.last(F.when(~is_change, F.struct("tran_type", "begin", "model_number")), True).over(before)
    v = v.withColumn("_next_nc", next_non_change).withColumn("_prev_nc", prev_non_change)
    before_cancel = is_change & (F.col("_next_nc.tran_type") == CANCEL)
    on_cancelled = is_change & (F.col("_prev_nc.tran_type") == CANCEL)
    v = v.withColumn("begin", F.when(before_cancel, F.least("begin", "_next_nc.begin")).otherwise(F.col("begin")))  # rule 4
    v = v.withColumn("begin", F.when(on_cancelled, F.least("begin", "_prev_nc.begin")).otherwise(F.col("begin")))  # rule 1
    v = v.withColumn("_place", F.when(on_cancelled, F.col("_prev_nc.model_number")).otherwise(F.col("model_number")))
    v = v.withColumn("_not_moved", F.when(on_cancelled, 0).otherwise(1))
    # rule 3: the non-change history of the term, two steps back
    nc = v.filter(~is_change)
    ncw = Window.partitionBy(*TERM).orderBy("model_number", "job_id")
    nc = nc.select(*TERM, "model_number", "tran_type", "begin",
                   F.lag("tran_type", 1).over(ncw).alias("_t1"), F.lag("begin", 1).over(ncw).alias("_b1"),
                   F.lag("tran_type", 2).over(ncw).alias("_t2"), F.lag("begin", 2).over(ncw).alias("_b2"),
                   F.lag("model_number", 2).over(ncw).alias("_m2"))
    pulls = nc.filter((F.col("tran_type") == CANCEL) & (F.col("_t1") == REINSTATE) & (F.col("_t2") == CANCEL)
                      & (F.col("begin") < F.col("_b1")) & (F.col("begin") < F.col("_b2"))).select(
        *TERM, F.col("_m2").alias("_from"), F.col("model_number").alias("_to"), F.col("begin").alias("_pull"))
    j = v.join(pulls, TERM, "left").withColumn(
        "_hit", F.when((F.col("model_number") >= F.col("_from")) & (F.col("model_number") <= F.col("_to")), F.col("_pull"))
    )
    pulled = j.groupBy("job_id").agg(F.min("_hit").alias("_pull"))
    v = v.join(pulled, "job_id", "left").withColumn("begin", F.least("begin", F.coalesce("_pull", "begin")))
    # rule 5
    order = Window.partitionBy(*TERM).orderBy("begin", "_place", "_not_moved", "model_number", "job_id")
    end = F.when(is_cancel, F.col("begin")).otherwise(F.coalesce(F.lead("begin").over(order), F.col("period_end")))
    return v.select("job_id", "policy_number", "account_number", "term_number", "model_number", "tran_type", "eff", "close",
                    "begin", end.alias("end"), F.row_number().over(order).alias("timeline_order"))


def risk_exposure(jobs: DataFrame, slices: DataFrame) -> DataFrame:
    """Signed earned and written days per insured item and version, with a running total.

    Per policy term and item (``fixed_id``), over the term's bound versions in order,
    an item is *active* in a version when the policy is not cancelled and the item has a
    slice in effect at the version's date that is not inactive. A version then

    * adds days (multiplier 1) while the item is active: over the version's interval on
      the calendar-year clock, or from its effective date when it made the item active;
    * takes days back (-1) when it drops or deactivates the item: from its effective date
      to the day it was processed, as earlier versions earned until then; a cancellation
      takes back its own interval. Nothing is taken back from before the item was active;
    * has no days (0) when the item neither is nor was active.

    Written days are those from the version's begin to the period end, added when the item
    becomes active and removed when it stops being so; a repeated cancellation removes the
    further days it takes back. The running total accumulates earned days in version order.
    """
    tx = transaction_exposure(jobs).select("job_id", *TERM, "model_number", "tran_type", "cy_begin", "cy_end", "period_end")
    versions = bound_versions(jobs)
    tx = tx.join(versions.select("job_id", F.to_date("trans_eff_date").alias("_eff")), "job_id")
    items = effective_items(versions, slices).select("job_id", "fixed_id", "is_inactive")
    item_ids = tx.join(items.select("job_id", "fixed_id"), "job_id").select(*TERM, "fixed_id").distinct()
    grid = tx.join(item_ids, TERM).join(items, ["job_id", "fixed_id"], "left")
    w = Window.partitionBy(*TERM, "fixed_id").orderBy("model_number", "job_id")
    so_far, before = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(Window.unboundedPreceding, -1)
    status = F.last(F.when(F.col("tran_type").isin(CANCEL, REINSTATE), F.col("tran_type")), True).over(so_far)
    g = grid.withColumn("_cancelled", F.coalesce(status == CANCEL, F.lit(False)))
    g = g.withColumn("is_active", ~F.col("_cancelled") & F.coalesce(F.col("is_inactive") == 0, F.lit(False)))
    # whether the item was active in the version before, and when the policy was last in force
    g = g.withColumn("_was_active", F.coalesce(F.lag("is_active").over(w), F.lit(False)))
    g = g.withColumn("_held", F.coalesce(F.last(F.when(~F.col("_cancelled"), F.col("is_active")), True).over(before), F.lit(False)))
    is_cancel, active, was_active = F.col("tran_type") == CANCEL, F.col("is_active"), F.col("_was_active")
    effective = F.least("_eff", "cy_begin")
    g = g.withColumn("_since", F.last(F.when(active & ~was_active, effective), True).over(so_far))
    takes_back = (is_cancel & F.col("_held")) | (~is_cancel & ~active & was_active)
    g = g.withColumn("multiplier", F.when(active, 1).when(takes_back, -1).otherwise(0))
    begin = F.when(active & ~was_active, effective).when(takes_back & is_cancel, F.greatest("cy_begin", "_since"))
    begin = begin.when(takes_back, F.greatest(effective, "_since")).otherwise(F.col("cy_begin"))
    end = F.when(active | (takes_back & is_cancel), F.col("cy_end")).otherwise(F.col("cy_begin"))
    g = g.withColumn("_begin", begin).withColumn("cy_end", F.greatest("_begin", end)).drop("cy_begin").withColumnRenamed("_begin", "cy_begin")
    g = g.withColumn("earned_days", F.datediff("cy_end", "cy_begin") * F.col("multiplier"))
    remaining = F.greatest(F.lit(0), F.datediff("period_end", "cy_begin"))
    written = F.when(active & ~was_active, remaining).when(~active & was_active, -remaining)
    g = g.withColumn("written_days", written.when(takes_back, F.col("earned_days")).otherwise(F.lit(0)))
    g = g.withColumn("running_earned_days", F.sum("earned_days").over(so_far))
    return g.select("job_id", *TERM, "fixed_id", "model_number", "tran_type", "is_active", "cy_begin", "cy_end", "multiplier",
                    "earned_days", "written_days", "running_earned_days")


# --- jobs over the lake tables -------------------------------------------------


def run_transaction_exposure(spark: SparkSession, d: str) -> DataFrame:
    return transaction_exposure(read_table(spark, d, "policy_jobs"))


def run_exposure_checks(spark: SparkSession, d: str) -> DataFrame:
    return exposure_checks(transaction_exposure(read_table(spark, d, "policy_jobs")))


def run_policy_timeline(spark: SparkSession, d: str) -> DataFrame:
    return policy_timeline(read_table(spark, d, "policy_jobs"))


def run_risk_exposure(spark: SparkSession, d: str) -> DataFrame:
    return risk_exposure(read_table(spark, d, "policy_jobs"), read_table(spark, d, "item_slices"))


def claim_frequency(exposure: DataFrame, claims: DataFrame) -> DataFrame:
    """Direct claims per earned exposure year, by product and calendar year.

    Each calendar-year exposure interval is split over the calendar years it spans
    (a bounded explode: an interval covers at most a few years); its signed days
    in each year, over 365.25, give earned exposure years. Claims count by the year
    of their loss date.
    """
    years = F.sequence(F.year("cy_begin"), F.year(F.date_sub("cy_end", 1)))
    parts = exposure.filter(F.col("cy_end") > F.col("cy_begin")).select("product_code", "cy_begin", "cy_end", "multiplier", F.explode(years).alias("year"))
    start = F.greatest(F.col("cy_begin"), F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    end = F.least(F.col("cy_end"), F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)))
    earned = parts.withColumn("days", F.datediff(end, start) * F.col("multiplier")).groupBy("product_code", "year").agg(
        (F.sum("days") / F.lit(365.25)).alias("exposure_years"))
    counts = claims.filter(F.col("business_type") == "Direct").groupBy("product_code", F.year("loss_date").alias("year")).agg(
        F.count(F.lit(1)).alias("claims"))
    j = earned.join(counts, ["product_code", "year"], "full")
    ey, n = F.coalesce(F.col("exposure_years"), F.lit(0.0)), F.coalesce(F.col("claims"), F.lit(0))
    return j.select("product_code", F.col("year").cast("int").alias("year"), ey.alias("exposure_years"), n.cast("bigint").alias("claims"),
                    F.when(ey > 0, n / ey).alias("frequency"))


def run_claim_frequency(spark: SparkSession, d: str) -> DataFrame:
    return claim_frequency(transaction_exposure(read_table(spark, d, "policy_jobs")), read_table(spark, d, "claim_headers"))


def pure_premium(frequency: DataFrame, measures: DataFrame) -> DataFrame:
    """Severity (incurred per claim) and pure premium (incurred per exposure year) by product and accident year.

    Incurred loss sums the direct loss lines of claims by the year of the claim's
    loss date; claims and exposure years come from :func:`claim_frequency`.
    """
    loss = measures.filter((F.col("cost_class") == "loss") & (F.col("business_type") == "Direct"))
    incurred = loss.groupBy("product_code", F.year("claim_loss_date").alias("year")).agg(
        F.sum(F.col("paid") - F.col("recovered") + F.col("reserve") - F.col("recovery_reserve")).cast("double").alias("incurred_loss"))
    j = frequency.join(incurred, ["product_code", "year"], "full")
    inc = F.coalesce(F.col("incurred_loss"), F.lit(0.0))
    n = F.coalesce(F.col("claims"), F.lit(0))
    ey = F.coalesce(F.col("exposure_years"), F.lit(0.0))
    return j.select("product_code", F.col("year").cast("int").alias("year"), n.cast("bigint").alias("claims"), ey.alias("exposure_years"),
                    inc.alias("incurred_loss"), F.when(n > 0, inc / n).alias("severity"), F.when(ey > 0, inc / ey).alias("pure_premium"))


def run_pure_premium(spark: SparkSession, d: str) -> DataFrame:
    freq = claim_frequency(transaction_exposure(read_table(spark, d, "policy_jobs")), read_table(spark, d, "claim_headers"))
    return pure_premium(freq, claim_measures(read_table(spark, d, "claim_lines"), read_table(spark, d, "claim_headers")))

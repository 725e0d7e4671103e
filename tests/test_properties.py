"""Laws checked on random inputs built here (many cases per example to keep Spark calls few)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapidary.plans import accounts, exposure, policy
from tests.test_claims_exposure import JOB_SCHEMA

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
DAY0 = dt.date(2024, 1, 1)


def d(n):
    return dt.datetime.combine(DAY0 + dt.timedelta(days=n), dt.time())


@SETTINGS
@given(st.lists(st.tuples(st.lists(st.integers(0, 5000), min_size=1, max_size=4), st.integers(-500, 5000)), min_size=1, max_size=12))
def test_allocated_premium_sums_to_total(spark, jobs):
    job_rows, slice_rows, posting_rows = [], [], []
    for j, (limits, premium) in enumerate(jobs):
        job_rows.append((j, f"P{j}", "A", f"{j}", "Submission", 1, 1, "Bound", "PJ", d(0), d(365), d(10), d(10), None, d(0), "TX", "US", None, None, "x", DAY0))
        for i, lim in enumerate(limits):
            slice_rows.append((100 * j + i, "p", j, i, i, None, None, "Ring", Decimal(lim), "z", "TX", "SCH", 0, "", []))
        posting_rows.append((j, j, None, "c", "JWL", "Item", "Premium", "Direct", DAY0, DAY0, Decimal(premium), d(1), None, None, None, None, False))
    slices_schema = ("slice_id long, public_id string, branch_id long, fixed_id long, item_number long, effective_date timestamp_ntz, "
                     "expiration_date timestamp_ntz, item_class string, item_limit decimal(38,9), risk_postal_code string, risk_state string, "
                     "coverage_type_code string, is_inactive long, description string, features array<struct<name: string, value: string>>")
    postings_schema = ("posting_id long, job_id long, fixed_id long, coverage_public_id string, coverage_code string, coverage_level string, "
                       "charge_group string, business_type string, effective_date date, expiration_date date, amount decimal(38,9), posted_ts timestamp_ntz, "
                       "written_date date, ceding_rate double, commission_rate double, agreement_number string, is_onset boolean")
    versions = policy.bound_versions(spark.createDataFrame(job_rows, JOB_SCHEMA))
    out = policy.allocate_premium(versions, spark.createDataFrame(slice_rows, slices_schema), spark.createDataFrame(posting_rows, postings_schema))
    sums = {r.job_id: (r.s, r.lim) for r in out.groupBy("job_id").agg(F.sum("allocated_premium").alias("s"), F.sum("item_limit").alias("lim")).collect()}
    for j, (limits, premium) in enumerate(jobs):
        s, lim = sums[j]
        assert abs(s - (premium if sum(limits) > 0 else 0)) < 1e-6
    assert out.filter((F.col("item_limit") == 0) & (F.col("allocated_premium") != 0)).count() == 0


@SETTINGS
@given(st.lists(st.tuples(st.integers(-400, 400), st.integers(0, 400), st.integers(-100000, 100000)), min_size=1, max_size=30))
def test_earned_never_exceeds_amount(spark, rows):
    data = [(i, DAY0 + dt.timedelta(days=s), DAY0 + dt.timedelta(days=s + t), Decimal(a) / 100) for i, (s, t, a) in enumerate(rows)]
    df = spark.createDataFrame(data, "posting_id long, effective_date date, expiration_date date, amount decimal(38,9)").withColumns(
        {"business_type": F.lit("Direct"), "charge_group": F.lit("Premium")})
    out = {r.posting_id: r for r in policy.earned_premium(df, DAY0).collect()}
    for i, (s, t, a) in enumerate(rows):
        r = out[i]
        assert abs(r.earned_amount) <= abs(Decimal(a) / 100) + Decimal("0.005")
        assert 0 <= r.elapsed_days <= max(t, 0)


@SETTINGS
@given(st.lists(st.tuples(st.lists(st.integers(1, 40), max_size=4), st.booleans(), st.integers(0, 30)), min_size=1, max_size=10))
def test_calendar_and_policy_year_totals_agree_on_valid_histories(spark, terms):
    rows, jid = [], 0
    for p, (gaps, cancel, lag) in enumerate(terms):
        day, model = 0, 1
        rows.append((jid, f"P{p}", "A", str(jid), "Submission", 1, model, "Bound", "PJ", d(0), d(365), d(0), d(0), None, d(0), "TX", "US", None, None, "x", DAY0))
        for g in gaps:
            jid, model, day = jid + 1, model + 1, day + g
            rows.append((jid, f"P{p}", "A", str(jid), "PolicyChange", 1, model, "Bound", "PJ", d(0), d(365), d(day), d(day), None, d(0), "TX", "US", None, None, "x", DAY0))
        if cancel:
            jid, model = jid + 1, model + 1
            eff = day + 1 + lag
            rows.append((jid, f"P{p}", "A", str(jid), "Cancellation", 1, model, "Bound", "PJ", d(0), d(365), d(eff), d(eff + lag), d(eff), d(0), "TX", "US", None, None, "x", DAY0))
        jid += 1
    e = exposure.transaction_exposure(spark.createDataFrame(rows, JOB_SCHEMA))
    assert exposure.exposure_checks(e).count() == 0


def test_relanding_a_day_changes_nothing(spark, sf001):
    changes = spark.read.parquet(os.path.join(sf001, "account_changes.parquet"))
    root = tempfile.mkdtemp(prefix="lapidary-reland-")
    first = accounts.account_change_ingest(spark, changes, dt.date(2024, 12, 31), root)
    expected = sorted(map(tuple, first.collect()))
    landed_before = spark.read.parquet(f"{root}/landed").count()
    day = changes.agg(F.max("load_date")).first()[0]
    accounts.land_pulls(spark, changes.filter(F.col("load_date") == day), f"{root}/landed", f"{root}/manifest")
    assert spark.read.parquet(f"{root}/landed").count() == landed_before
    again = accounts.account_change_ingest(spark, changes, dt.date(2024, 12, 31), tempfile.mkdtemp(prefix="lapidary-reland-"))
    assert sorted(map(tuple, again.collect())) == expected

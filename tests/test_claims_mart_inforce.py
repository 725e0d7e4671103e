"""The claims mart, the in-force list of items and policy retention on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from lapidary.plans import claims, policy

DAY = dt.date(2024, 12, 31)
VERSION = (
    "job_id long, policy_number string, term_number long, model_number long, tran_type string, transaction_status string, product_code string, "
    "period_eff_date timestamp_ntz, period_end_date timestamp_ntz, trans_eff_date timestamp_ntz, bq_load_date date"
)


def version(job, number, term, model, kind, start, end, since=None, product="PJ"):
    return (job, number, term, model, kind, "Bound", product, start, end, since or start, DAY)


def test_items_in_force_follow_the_version_in_effect(spark):
    start, end = dt.datetime(2024, 1, 10), dt.datetime(2025, 1, 10)
    versions = spark.createDataFrame(
        [version(1, "P1", 1, 1, "Submission", start, end), version(2, "P1", 1, 2, "PolicyChange", start, end, dt.datetime(2024, 2, 29)),
         version(3, "P1", 1, 3, "Cancellation", start, end, dt.datetime(2024, 3, 15))], VERSION)
    slices = spark.createDataFrame(
        [(10, 1, 5, None, None, "Ring", "WI", "SCH", 900, 0), (20, 2, 5, None, None, "Ring", "WI", "SCH", 950, 0), (21, 2, 5, dt.datetime(2024, 2, 1), None, "Ring", "IL", "SCH", 990, 0),
         (22, 2, 6, None, None, "Watch", "WI", "UNSCH", 70, 0), (23, 2, 7, None, None, "Watch", "WI", "SCH", 70, 1), (30, 3, 5, None, None, "Ring", "WI", "SCH", 950, 0)],
        "slice_id long, branch_id long, fixed_id long, effective_date timestamp_ntz, expiration_date timestamp_ntz, item_class string, risk_state string, "
        "coverage_type_code string, item_limit long, is_inactive long")
    postings = spark.createDataFrame(
        [(1, 5, "Direct", "Premium", start.date(), end.date(), 100), (2, 5, "Direct", "Premium", dt.date(2024, 2, 29), end.date(), 20), (1, 5, "Direct", "Tax", start.date(), end.date(), 7),
         (1, None, "Direct", "Premium", start.date(), end.date(), 3), (1, 5, "Direct", "Premium", start.date(), dt.date(2024, 2, 29), 1)],
        "job_id long, fixed_id long, business_type string, charge_group string, effective_date date, expiration_date date, amount long")
    rows = policy.item_inforce(versions, slices, postings, policy.month_ends(2024)).collect()
    found = sorted((r.month_end.month, r.fixed_id, r.job_id, r.risk_state, int(r.item_limit), int(r.premium_inforce)) for r in rows)
    assert found == [(1, 5, 1, "WI", 900, 101), (2, 5, 2, "IL", 990, 120), (2, 6, 2, "WI", 0, 0)]
    assert policy.month_ends(2024)[1] == dt.datetime(2024, 2, 29) and policy.month_ends(2023)[11] == dt.datetime(2023, 12, 31)


def test_retention_counts_each_ended_term_once(spark):
    a, b, c = dt.datetime(2023, 5, 1), dt.datetime(2024, 5, 1), dt.datetime(2025, 5, 1)
    jobs = [
        version(1, "P1", 1, 1, "Submission", a, b), version(1, "P1", 1, 1, "Submission", a, b), version(2, "P1", 2, 1, "Renewal", b, c),  # renewed, the second term still runs
        version(3, "P2", 1, 1, "Submission", a, b), version(4, "P2", 1, 2, "Cancellation", a, b), version(5, "P2", 2, 1, "Renewal", b, c),  # cancelled counts first
        version(6, "P3", 1, 1, "Submission", a, b), version(7, "P4", 1, 1, "Cancellation", a, b, product="PA"),
    ]
    rows = policy.policy_retention(spark.createDataFrame(jobs, VERSION)).collect()
    month = dt.date(2024, 5, 1)
    assert sorted(map(tuple, rows)) == [("PA", month, 1, 1, 0, None), ("PJ", month, 3, 1, 1, 0.5)]

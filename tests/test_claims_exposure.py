"""Claims and exposure rules on small histories built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lapidary.plans import claims, exposure

LINE_SCHEMA = ("line_id long, claim_number string, transaction_type string, cost_type string, cost_category string, "
               "does_not_erode_reserves boolean, line_status string, loss_date timestamp_ntz, accounting_date timestamp_ntz, "
               "created_ts timestamp_ntz, amount decimal(38,9), offset_of_line_id long, is_onset boolean")
HEADER_SCHEMA = ("claim_id long, claim_number string, policy_number string, fixed_id long, product_code string, business_type string, "
                 "loss_date timestamp_ntz, reported_date timestamp_ntz, loss_cause string, loss_state string, "
                 "contacts array<struct<role: string, name: string, email: string, phone: string>>, "
                 "status_history array<struct<history_id: long, status: string, entered_ts: timestamp_ntz>>, bq_load_date date")


def ts(y, m, d, h=0):
    return dt.datetime(y, m, d, h)


def line(i, claim, tt, amount, acct, cost="ClaimCost", status="submitted", erode=None, offset=None, onset=False):
    return (i, claim, tt, cost, "x", erode, status, ts(2013, 5, 1), acct, acct, Decimal(amount), offset, onset)


def header(claim, btype="Direct", product="PJ", loss=ts(2013, 5, 1), history=None, contacts=None):
    return (1, claim, "P-1", 7, product, btype, loss, loss, "Theft", "TX", contacts or [], history or [], dt.date(2024, 12, 31))


def test_measures_reserve_erosion_and_ceded(spark):
    lines = spark.createDataFrame([
        line(1, "C1", "Reserve", "1000", ts(2024, 1, 2)),
        line(2, "C1", "Payment", "400", ts(2024, 2, 2)),
        line(3, "C1", "Payment", "50", ts(2024, 2, 3), erode=True),
        line(4, "C1", "Recovery", "30", None, status="voided"),
        line(5, "C2", "RecoveryReserve", "20", ts(2024, 1, 1)),
        line(5, "C2", "RecoveryReserve", "20", ts(2024, 1, 1)),  # an exact re-landed copy
        line(6, "C9", "Reserve", "5", ts(2024, 1, 1)),  # no header: dropped
    ], LINE_SCHEMA)
    headers = spark.createDataFrame([header("C1"), header("C2", btype="Ceded")], HEADER_SCHEMA)
    m = {r.line_id: r for r in claims.claim_measures(lines, headers).collect()}
    assert sorted(m) == [1, 2, 3, 4, 5]
    assert (m[1].reserve, m[2].reserve, m[2].paid, m[3].reserve, m[3].paid) == (1000, -400, 400, 0, 50)
    assert (m[4].recovery_reserve, m[4].recovered, m[4].accounting_ts) == (-30, 30, m[4].accounting_ts)
    assert (m[5].recovery_reserve, m[5].recovered) == (0, 0)


def test_loss_triangle_pools_old_years_and_carries_reserve(spark):
    lines = spark.createDataFrame([
        line(1, "C1", "Reserve", "1000", ts(2024, 10, 5)),
        line(2, "C1", "Payment", "400", ts(2024, 12, 20)),
        line(3, "C1", "Payment", "99", ts(2025, 1, 2)),  # after as_of: ignored
    ], LINE_SCHEMA)
    headers = spark.createDataFrame([header("C1", loss=ts(2010, 1, 1))], HEADER_SCHEMA)
    tri = claims.loss_triangle(claims.claim_measures(lines, headers), dt.date(2024, 12, 31)).orderBy("eval_month").collect()
    assert [(r.accident_year, r.eval_month.month) for r in tri] == [(2015, 10), (2015, 11), (2015, 12)]
    assert [r.reserve for r in tri] == [1000, 1000, 600]
    assert [r.paid for r in tri] == [0, 0, 400]
    assert [r.reported for r in tri] == [1000, 0, 0]


def test_claim_count_triangle_open_and_closed(spark):
    history = [(1, "Open", ts(2024, 10, 3)), (2, " closed ", ts(2024, 11, 9)), (3, "REOPENED", ts(2024, 12, 1))]
    headers = spark.createDataFrame([header("C1", history=history, loss=ts(2024, 10, 1))], HEADER_SCHEMA)
    lines = spark.createDataFrame([line(1, "C1", "Payment", "10", ts(2024, 9, 1))], LINE_SCHEMA)
    out = claims.claim_count_triangle(headers, claims.claim_measures(lines, headers), dt.date(2024, 12, 31)).orderBy("eval_month").collect()
    assert [(r.eval_month.month, r.open_count, r.closed_zero_paid, r.closed_with_paid) for r in out] == [(10, 1, 0, 0), (11, 0, 0, 1), (12, 1, 0, 0)]


def test_status_intervals_and_contacts(spark):
    contacts = [("Claimant ", "Renée", None, None), ("claimant", "Second", None, None), ("vendor", "V", None, None)]
    history = [(2, "Closed", ts(2024, 1, 1, 11)), (1, "Open", ts(2024, 1, 1, 10))]
    headers = spark.createDataFrame([header("C1", history=history, contacts=contacts)], HEADER_SCHEMA)
    iv = claims.claim_status_intervals(headers).orderBy("entered_ts").collect()
    assert iv[0].ending_ts == dt.datetime(2024, 1, 1, 10, 59, 59) and iv[1].ending_ts == dt.datetime(9999, 12, 31)
    a = claims.claim_attributes(headers).first()
    assert (a.n_contacts, a.claimant_name, a.vendor_name, a.adjuster_name) == (3, "Renée", "V", None)


JOB_SCHEMA = ("job_id long, policy_number string, account_number string, job_number string, tran_type string, term_number long, "
              "model_number long, transaction_status string, product_code string, period_eff_date timestamp_ntz, period_end_date timestamp_ntz, "
              "trans_eff_date timestamp_ntz, job_close_date timestamp_ntz, cancel_eff_date timestamp_ntz, original_eff_date timestamp_ntz, "
              "insured_state string, insured_country string, insured_birth_date date, agency_code string, source_of_business string, bq_load_date date")


def job(i, tran, model, eff, close, cancel=None, policy="P1"):
    start, end = ts(2024, 1, 1), ts(2025, 1, 1)
    return (i, policy, "A1", f"{i:010d}", tran, 1, model, "Bound", "PJ", start, end, eff, close, cancel, start, "TX", "US", None, None, "Direct", dt.date(2024, 12, 31))


def exposure_of(spark, rows):
    return {r.job_id: r for r in exposure.transaction_exposure(spark.createDataFrame(rows, JOB_SCHEMA), dt.date(2024, 6, 1)).collect()}


def test_exposure_simple_change_and_cancellation(spark):
    e = exposure_of(spark, [
        job(1, "Submission", 1, ts(2024, 1, 1), ts(2023, 12, 20)),
        job(2, "PolicyChange", 2, ts(2024, 3, 1), ts(2024, 3, 5)),
        job(3, "Cancellation", 3, ts(2024, 7, 1), ts(2024, 6, 20), cancel=ts(2024, 7, 1)),
    ])
    assert (e[1].cy_begin, e[1].cy_end) == (dt.date(2024, 1, 1), dt.date(2024, 3, 5))
    assert (e[2].cy_begin, e[2].cy_end) == (dt.date(2024, 3, 5), dt.date(2024, 7, 1))
    assert (e[3].cy_begin, e[3].cy_end, e[3].multiplier, e[3].py_days) == (dt.date(2024, 7, 1), dt.date(2024, 7, 1), -1, 0)
    assert sum(r.cy_days for r in e.values()) == sum(r.py_days for r in e.values())
    assert all(r.is_active for r in e.values())


def test_exposure_repeated_cancellation_and_out_of_sequence(spark):
    e = exposure_of(spark, [
        job(1, "Submission", 1, ts(2024, 1, 1), ts(2024, 1, 1)),
        job(2, "PolicyChange", 2, ts(2024, 5, 1), ts(2024, 5, 2)),
        job(3, "PolicyChange", 3, ts(2024, 3, 1), ts(2024, 4, 1)),  # both dates before the prior change: out of sequence
        job(4, "Cancellation", 4, ts(2024, 9, 1), ts(2024, 9, 1)),
        job(5, "Cancellation", 5, ts(2024, 8, 1), ts(2024, 9, 10)),  # repeated, dated back
    ])
    assert e[3].out_of_sequence and not e[2].out_of_sequence
    assert e[1].cy_end <= dt.date(2024, 4, 1)
    assert (e[5].cy_begin, e[5].cy_end, e[5].multiplier) == (dt.date(2024, 8, 1), dt.date(2024, 9, 1), -1)
    for r in e.values():
        assert r.cy_begin <= r.cy_end and r.py_begin <= r.py_end


def test_exposure_checks_flag_planted_faults(spark):
    bad = spark.createDataFrame([
        ("P1", 1, 10, dt.date(2024, 1, 1), dt.date(2025, 1, 1), dt.date(2024, 5, 1), dt.date(2024, 4, 1), dt.date(2024, 5, 1), dt.date(2024, 4, 1), 1, -30, -30),
        ("P2", 1, 11, dt.date(2024, 1, 1), dt.date(2025, 1, 1), dt.date(2024, 1, 1), dt.date(2025, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 6, 1), 1, 400, 152),
    ], "policy_number string, term_number int, job_id long, period_start date, period_end date, cy_begin date, cy_end date, py_begin date, py_end date, multiplier int, cy_days int, py_days int")
    found = {(r.policy_number, r.check_name) for r in exposure.exposure_checks(bad).collect()}
    assert ("P1", "end_before_begin") in found and ("P2", "exceeds_term") in found and ("P2", "cy_py_mismatch") in found
    good = exposure.exposure_checks(exposure.transaction_exposure(spark.createDataFrame([job(1, "Submission", 1, ts(2024, 1, 1), ts(2024, 1, 1))], JOB_SCHEMA)))
    assert good.count() == 0


def test_policy_timeline_rules(spark):
    rows = [
        job(1, "Submission", 1, ts(2024, 1, 1), ts(2024, 1, 1)),
        job(2, "PolicyChange", 2, ts(2024, 6, 1), ts(2024, 6, 1)),
        job(3, "PolicyChange", 3, ts(2024, 7, 1), ts(2024, 7, 1)),
        job(4, "Cancellation", 4, ts(2024, 5, 1), ts(2024, 7, 2)),
        job(5, "Cancellation", 5, ts(2024, 4, 1), ts(2024, 7, 3)),
    ]
    t = {r.job_id: r for r in exposure.policy_timeline(spark.createDataFrame(rows, JOB_SCHEMA)).collect()}
    assert t[4].begin == t[5].begin == dt.date(2024, 4, 1)  # consecutive cancellations take the earliest date
    assert t[2].begin <= dt.date(2024, 4, 1) and t[3].begin <= dt.date(2024, 4, 1)  # changes before a cancellation
    assert t[4].begin == t[4].end and t[1].end <= dt.date(2024, 4, 1)


def test_reinstatement_on_the_day_of_its_cancellation_keeps_cover(spark):
    rows = [
        job(1, "Submission", 1, ts(2024, 1, 1), ts(2024, 1, 1)),
        job(2, "Cancellation", 2, ts(2024, 5, 1), ts(2024, 5, 1)),
        job(3, "Reinstatement", 3, ts(2024, 5, 1), ts(2024, 5, 2)),
    ]
    t = {r.job_id: r for r in exposure.policy_timeline(spark.createDataFrame(rows, JOB_SCHEMA)).collect()}
    assert (t[3].begin, t[3].end, t[3].timeline_order) == (dt.date(2024, 5, 1), dt.date(2025, 1, 1), 3)


def test_item_days_when_added_dropped_reactivated_and_cancelled(spark):
    day = lambda n: ts(2024, 1, 1) + dt.timedelta(days=n)
    rows = [
        job(1, "Submission", 1, day(0), day(0)),
        job(2, "PolicyChange", 2, day(100), day(110)),  # processed ten days late
        job(3, "PolicyChange", 3, day(200), day(200)),
        job(4, "Cancellation", 4, day(300), day(305)),
    ]
    held = {"kept": [1, 2, 3, 4], "dropped": [1], "added": [2, 3, 4], "back": [1, 3, 4]}
    slices = [(10 * i + n, version, n, 0, None, None) for n, versions in enumerate(held.values()) for i, version in enumerate(versions)]
    slices = spark.createDataFrame(slices, "slice_id long, branch_id long, fixed_id long, is_inactive int, effective_date timestamp_ntz, expiration_date timestamp_ntz")
    out = exposure.risk_exposure(spark.createDataFrame(rows, JOB_SCHEMA), slices).collect()
    total = {name: sum(r.earned_days for r in out if r.fixed_id == n) for n, name in enumerate(held)}
    assert total == {"kept": 300, "dropped": 100, "added": 200, "back": 200}
    written = {name: sum(r.written_days for r in out if r.fixed_id == n) for n, name in enumerate(held)}
    assert written == total


def test_development_factors_against_python(spark, sf001):
    import collections

    tri = claims.loss_triangle(claims.claim_measures(spark.read.parquet(f"{sf001}/claim_lines.parquet"), spark.read.parquet(f"{sf001}/claim_headers.parquet")),
                               dt.date(2024, 12, 31))
    rows = tri.collect()
    cum = collections.defaultdict(lambda: collections.defaultdict(Decimal))
    for r in rows:
        cum[(r.product_code, r.accident_year)][r.eval_month.year - r.accident_year + 1] += r.reported
    sums = collections.defaultdict(lambda: [Decimal(0), Decimal(0), 0])
    for (p, a), moves in cum.items():
        running, c = Decimal(0), {}
        for k in sorted(moves):
            running += moves[k]
            c[k] = running
        for k in c:
            if k + 1 in c:
                s = sums[(p, k)]
                s[0] += c[k]
                s[1] += c[k + 1]
                s[2] += 1
    got = {(r.product_code, r.dev_year_from): (r.factor, r.n_accident_years) for r in claims.development_factors(tri, dt.date(2024, 12, 31)).collect()}
    assert set(got) == set(sums)
    for k, (a, b, n) in sums.items():
        f, m = got[k]
        assert m == n and (f is None if a == 0 else abs(f - float(b / a)) < 1e-9)


def test_reserve_adequacy_small_triangle(spark):
    schema = "product_code string, accident_year int, eval_month date, paid decimal(38,9), recoveries decimal(38,9), net_paid decimal(38,9), reported decimal(38,9), reserve decimal(38,9)"
    m = lambda y, mo: dt.date(y, mo, 1)
    D = Decimal
    rows = [  # two accident years; movements at year ends only
        ("PJ", 2022, m(2022, 12), D(0), D(0), D(10), D(100), D(90)), ("PJ", 2022, m(2023, 12), D(0), D(0), D(50), D(50), D(40)),
        ("PJ", 2022, m(2024, 12), D(0), D(0), D(30), D(10), D(20)),
        ("PJ", 2023, m(2023, 12), D(0), D(0), D(20), D(200), D(180)), ("PJ", 2023, m(2024, 12), D(0), D(0), D(100), D(100), D(80)),
        ("PJ", 2024, m(2024, 12), D(0), D(0), D(5), D(50), D(45)),
    ]
    tri = spark.createDataFrame(rows, schema)
    f = {(r.dev_year_from): r.factor for r in claims.development_factors(tri, dt.date(2024, 12, 31)).collect()}
    assert abs(f[1] - (150 + 300) / (100 + 200)) < 1e-12 and abs(f[2] - 160 / 150) < 1e-12
    out = {r.accident_year: r for r in claims.reserve_adequacy(tri, claims.development_factors(tri, dt.date(2024, 12, 31)), dt.date(2024, 12, 31)).collect()}
    assert abs(out[2022].cdf - 1.0) < 1e-12 and abs(out[2023].cdf - f[2]) < 1e-12 and abs(out[2024].cdf - f[1] * f[2]) < 1e-12
    assert abs(out[2024].ultimate - 50 * f[1] * f[2]) < 1e-9 and abs(out[2024].ibnr - (50 * f[1] * f[2] - 50)) < 1e-9
    assert abs(out[2023].reserve_gap - (300 * f[2] - 120 - 80)) < 1e-9


def test_development_counts_losses_of_early_years(spark, sf001, tmp_path):
    """The same claims ten years earlier keep every movement."""
    def moved(df, *cols):
        return df.withColumns({c: (F.col(c) - F.expr("INTERVAL 10 YEARS")).cast(df.schema[c].dataType) for c in cols})

    moved(spark.read.parquet(f"{sf001}/claim_headers.parquet"), "loss_date").write.parquet(f"{tmp_path}/claim_headers.parquet")
    moved(spark.read.parquet(f"{sf001}/claim_lines.parquet"), "accounting_date", "created_ts", "loss_date").write.parquet(f"{tmp_path}/claim_lines.parquet")

    def first_factors(folder):
        return {r.product_code: r.n_accident_years for r in claims.run_development_factors(spark, str(folder)).filter("dev_year_from = 1").collect()}

    early = first_factors(tmp_path)
    assert early and all(early.get(p, 0) >= n for p, n in first_factors(sf001).items())
    assert min(r.accident_year for r in claims.run_reserve_adequacy(spark, str(tmp_path)).collect()) < 2015

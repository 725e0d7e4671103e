"""Domain operators whose inputs the lake does not carry, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lapidary.plans import policy, scoring


def test_territory_factor(spark):
    # made up for the test: census figures per postal code
    census = spark.createDataFrame([("60601", 5000.0, 1.2, 9.0, 1.0), ("60602", 50.0, 2.5, 1.0, 2.0)],
                                   "postal_code string, density double, vehicles double, giving double, income double")
    bands = spark.createDataFrame([
        ("density", 0.0, 1000.0, 0.9, None), ("density", 1000.0, 1e9, 1.2, None),
        ("vehicles", 0.0, 2.0, 1.0, None), ("vehicles", 2.0, 10.0, 1.1, None),
        ("giving_minus_income", -3.0, 0.0, 1.05, None), ("giving_minus_income", 0.0, 3.0, 0.95, None),
        ("territory_band", 0.0, 1.0, None, 1), ("territory_band", 1.0, 5.0, None, 2),
    ], "factor_name string, band_min double, band_max double, coefficient double, rank_value long")
    out = {r.postal_code: (r.territory_factor, r.territory_rank) for r in scoring.territory_factor(census, bands).collect()}
    assert out == {"60601": (1.14, 2), "60602": (1.04, 2)}  # 1.2*1.0*0.95 (gap clamped to 3); 0.9*1.1*1.05 = 1.0395


def test_service_plan_limit(spark):
    # made up for the test: a plan, its transfer to a new owner, and three repairs
    sales = spark.createDataFrame([(1, None, 99.0, 500.0), (2, 1, 0.0, 100.0)], "sale_id long, original_sale_id long, plan_price double, liability_limit double")
    repairs = spark.createDataFrame([(10, 1, dt.date(2024, 1, 1), 200.0), (11, 2, dt.date(2024, 2, 1), 300.0), (12, 2, dt.date(2024, 3, 1), 50.0)],
                                    "repair_id long, sale_id long, repair_date date, cost double")
    out = {r.repair_id: (r.original_sale_id, r.limit_used, r.limit_used_up) for r in policy.service_plan_claims(repairs, sales).collect()}
    assert out == {10: (1, 200.0, False), 11: (1, 500.0, True), 12: (1, 550.0, True)}


def test_priority_rank_and_amount_due(spark):
    v = spark.createDataFrame([("P", "Quoted", 2), ("P", "Bound", 1), ("P", "Draft", 3), ("P", "Bound", 5)], "p string, s string, m int")
    ranks = {(r.s, r.m): r.priority_rank for r in policy.priority_rank(v, ["p"], "s", ["Bound", "Quoted"], [F.col("m").desc()]).collect()}
    assert ranks == {("Bound", 5): 1, ("Bound", 1): 2, ("Quoted", 2): 3, ("Draft", 3): 4}
    # made up for the test: invoices of three accounts
    inv = spark.createDataFrame([
        ("A", 1, dt.date(2024, 5, 1), 10.0, False), ("A", 2, dt.date(2024, 7, 1), 20.0, False), ("A", 3, dt.date(2024, 8, 1), 30.0, False),
        ("B", 4, dt.date(2024, 4, 1), 40.0, False), ("B", 5, dt.date(2024, 5, 1), 50.0, False),
        ("C", 6, dt.date(2024, 1, 1), 60.0, True), ("C", 7, dt.date(2024, 2, 1), 70.0, True),
    ], "account_number string, invoice_id long, due_date date, amount double, is_paid boolean")
    due = {r.account_number: (r.invoice_id, r.amount_due) for r in policy.amount_due(inv, dt.date(2024, 6, 1)).collect()}
    assert due == {"A": (2, 20.0), "B": (5, 50.0), "C": (7, 70.0)}


def test_documents_of_every_source_are_flattened(spark):
    """The documents are made up for this test."""
    from lapidary.plans import responses

    rows = [(1, "places", "{'place_id': 'p', 'id': 7}"), (2, "rating", '{"id": "q", "items": [{"n": 1}, {"n": 2}]}'), (3, "other", "{"), (4, None, '{"id": "z"}')]
    df = spark.createDataFrame(rows, "response_id long, source string, body string")
    out = {r.response_id: r.asDict() for r in responses.flatten_responses(spark, df).collect()}
    assert sorted(out) == [1, 2, 4] and out[1]["place_id"] == "p" and out[1]["id"] == "7" and out[2]["items_1_n"] == 2 and out[4]["id"] == "z"

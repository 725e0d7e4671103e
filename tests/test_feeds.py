"""Feeds for the customer data platform, and deliveries that appear whole or not at all."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from lapidary.plans import feeds
from lapidary.plans.policy import coverage_attributes
from lapidary.sources.delivery import Delivery

DAY = dt.date(2024, 6, 30)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="lapidary-test-")


def test_delivery_keeps_text_as_it_is(spark):
    rows = [(1, 'say "hi", \\"there\\"\nnext line'), (2, None), (3, "a,b")]
    delivery = Delivery(spark, scratch(), DAY)
    delivery.publish({"notes": spark.createDataFrame(rows, "id long, note string"), "none": spark.createDataFrame([], "id long, note string")})
    assert sorted(map(tuple, delivery.read("notes", ["id", "note"]).collect())) == [(str(i), t) for i, t in rows]
    lines = spark.read.text(f"{delivery.folder()}/none_20240630.csv").collect()
    assert [r.value for r in lines] == ["id,note"] and delivery.read("none", ["id", "note"]).count() == 0


def test_a_run_that_stops_halfway_publishes_nothing(spark, monkeypatch):
    delivery, two = Delivery(spark, scratch(), DAY), spark.range(2)
    write, written = Delivery._write, []

    def stops(self, rows, path):
        if written:
            raise KeyboardInterrupt
        written.append(path)
        return write(self, rows, path)

    monkeypatch.setattr(Delivery, "_write", stops)
    with pytest.raises(KeyboardInterrupt):
        delivery.publish({"a": two, "b": two})
    assert written and delivery.folder() is None and delivery.manifest() is None
    monkeypatch.setattr(Delivery, "_write", write)
    delivery.publish({"a": two, "b": two})
    first = delivery.folder()
    monkeypatch.setattr(Delivery, "_write", lambda self, rows, path: write(self, rows, path) - 1)
    with pytest.raises(RuntimeError, match="a: 1 rows of 2"):
        delivery.publish({"a": two, "b": two})
    assert delivery.folder() == first and {tuple(r) for r in delivery.manifest().collect()} == {("a", 2, 2), ("b", 2, 2)}


def test_all_feeds_are_delivered_in_full_and_as_delta(spark, sf001):
    counts = {r.feed: (r.full_rows, r.delta_rows) for r in feeds.run_customer_feeds_delivery(spark, sf001).collect()}
    for name in ("address", "product", "transaction", "transaction_item"):
        rows = getattr(feeds, f"run_{name}_feed")(spark, sf001)
        assert counts.pop(name) == (rows.count(), rows.filter("in_delta").count())
    full, delta = counts.pop("customer")
    assert full >= delta and not counts


def test_policy_level_coverages_have_no_item(spark):
    postings = spark.createDataFrame(
        [(7, "c1", "TAX", "Policy", None, dt.date(2024, 1, 1), dt.date(2025, 1, 1)), (7, "c1", "TAX", "Policy", None, dt.date(2023, 6, 1), None),
         (7, "c2", "ITEM", "Item", 5, dt.date(2024, 1, 1), dt.date(2025, 1, 1)), (7, "c3", "ITEM", "Item", 6, dt.date(2024, 1, 1), None),
         (8, "c4", "ITEM", "Item", 5, dt.date(2024, 1, 1), None)],
        "job_id long, coverage_public_id string, coverage_code string, coverage_level string, fixed_id long, effective_date date, expiration_date date")
    start, middle, end = dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1), dt.datetime(2025, 1, 1)
    versions = spark.createDataFrame([(7, start, end, middle, "PJ")],
                                     "job_id long, period_eff_date timestamp_ntz, period_end_date timestamp_ntz, trans_eff_date timestamp_ntz, product_code string")
    slices = spark.createDataFrame(
        [(1, 7, 5, None, middle, "Ring", 100, "TX", [("metal", "gold")]), (2, 7, 5, middle, None, "Watch", 200, "TX", [("metal", "silver"), ("metal", "Gold"), ("Metal", "A")])],
        "slice_id long, branch_id long, fixed_id long, effective_date timestamp_ntz, expiration_date timestamp_ntz, item_class string, item_limit long,"
        " risk_state string, features array<struct<name string, value string>>")
    found = {r.coverage_public_id: r for r in coverage_attributes(postings, versions, slices).collect()}
    assert set(found) == {"c1", "c2", "c3"}
    assert (found["c1"].coverage_start, found["c1"].coverage_end, found["c1"].slice_id, found["c1"].metal) == (dt.date(2023, 6, 1), dt.date(2025, 1, 1), None, None)
    assert (found["c2"].slice_id, found["c2"].is_effective, found["c2"].item_class, found["c2"].metal, found["c2"].gender) == (2, True, "Watch", "Gold", None)
    assert found["c3"].item_class is None

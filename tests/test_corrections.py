"""Cases worked out by hand for rules that are easy to get slightly wrong. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lapidary.operators import nested, relational
from lapidary.plans import firms, responses
from lapidary.sources import store


def test_arrays_inside_arrays_keep_every_member(spark):
    df = spark.createDataFrame([(1, {"items": [{"inputs": [1, 2, 3, 4, 5, 6, 7]}, {"inputs": []}]}), (2, {"items": None})],
                               "id int, doc struct<items: array<struct<inputs: array<int>>>>")
    out = nested.flatten_struct(df, "doc", ["id"])
    assert out.columns == ["id", *(f"items_{i}_inputs_{j}" for i in range(2) for j in range(7))]
    assert out.where("id = 1").first()[1:8] == (1, 2, 3, 4, 5, 6, 7)


def test_spelling_of_a_unit_does_not_change_the_address(spark):
    texts = ["12 Main St Suite 4", "12 Main St. Ste. 4", "12 Main St,Suite 4", "12  MAIN ST #4", "12 main st apt. 9b"]
    rows = spark.createDataFrame([(t,) for t in texts], "a string").select(firms.clean_address(F.col("a")).alias("a")).collect()
    assert {r.a for r in rows} == {"12 main st"}


def test_months_from_a_later_start_are_none(spark):
    row = spark.range(1).select(
        relational.month_sequence(F.lit(dt.date(2025, 1, 1)), F.lit(dt.date(2024, 12, 1))).alias("none"),
        relational.month_sequence(F.lit(dt.date(2024, 11, 1)), F.lit(dt.date(2024, 12, 1))).alias("two"),
    ).first()
    assert row.none == [] and row.two == [dt.date(2024, 11, 1), dt.date(2024, 12, 1)]


def test_numbered_column_names_avoid_real_ones(spark):
    df = spark.createDataFrame([("s", '{"A": 1, "a": 2, "a_1": 3}')], "source string, body string")
    names = {r.raw_name: r.column_name for r in responses.normalize_column_names(df).collect()}
    assert len(set(names.values())) == 3 and names["a_1"] == "a_1"


def test_commit_after_an_orphaned_folder(spark, tmp_path):
    table = store.VersionedTable(spark, f"{tmp_path}/t")
    table.commit(spark.range(2))
    spark.range(9).write.parquet(table.version_path(2))  # as left by a run that stopped before its log entry
    table.commit(spark.range(5))
    assert store.VersionedTable(spark, f"{tmp_path}/t").read().count() == 5

"""General helpers: rules, casts, conforming, aliases, joins, dates, SQL functions and write modes."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapidary.functions import common
from lapidary.sources import readers, store


def test_rules_casts_and_conform(spark):
    df = spark.createDataFrame([("1", " 2.5 ", "x"), ("", "bad", None)], "a string, b string, c string")
    rules = common.apply_rules([(F.col("c").isNull(), "missing"), (F.col("a") == "1", "one")], "other")
    assert [r[0] for r in df.select(rules).collect()] == ["one", "missing"]
    cast = common.cast_columns(df, {"a": "int", "b": "double"}, {"b": 0.0}).collect()
    assert [(r.a, r.b) for r in cast] == [(1, 2.5), (None, 0.0)]
    assert common.conform_columns(df, ["c", "z", "a"]).columns == ["a", "c", "z"]


def test_canonicalize_and_lineage(spark):
    df = spark.createDataFrame([("pg view",), ("Login",)], "e string")
    aliases = spark.createDataFrame([("pg view", "Page View"), ("pg view", "Page View")], "variant string, label string")
    assert sorted(r.e for r in common.canonicalize(df, "e", aliases).collect()) == ["Login", "Page View"]
    stamped = common.stamp_lineage(df, dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 3))
    assert {"extract_ts", "land_date", "run_ts"} <= set(stamped.columns)


def test_null_aware_anti_join(spark):
    a = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    b = spark.createDataFrame([(1,)], "k int")
    b_null = spark.createDataFrame([(1,), (None,)], "k int")
    assert sorted(r.k for r in common.anti_join(a, b, ["k"]).collect() if r.k is not None) == [2]
    assert [r.k for r in common.anti_join(a, b, ["k"], null_aware=True).collect()] == [2]
    assert common.anti_join(a, b_null, ["k"], null_aware=True).count() == 0


def test_contains_join_and_fallback(spark):
    a = spark.createDataFrame([(1, "12 Main St Suite 4"), (2, "9 Elm")], "k int, addr string")
    b = spark.createDataFrame([(1, "main st"), (2, "oak")], "k int, frag string")
    assert [r.k for r in common.contains_join(a, b, ["k"], "addr", "frag").collect()] == [1]
    df = spark.createDataFrame([("p", 1, True, 5), ("p", 2, False, 3)], "g string, loc int, primary boolean, line int")
    got = df.groupBy("g").agg(common.fallback_aggregate([(F.col("primary"), F.col("loc")), (F.lit(True), F.col("loc"))]).alias("x")).first().x
    assert got == 1


def test_dates_and_durations(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29), 20240229, "1700000000", 3725)], "d date, k int, t string, s long")
    r = df.select(common.date_to_key(F.col("d")), common.key_to_date(F.col("k")), common.to_timestamp_any(F.col("t")).cast("long"),
                  common.to_timestamp_any(F.lit("1700000000123")).cast("long"), common.format_duration(F.col("s")),
                  common.later_of(F.col("d"), F.lit(None).cast("date"))).first()
    assert tuple(r) == (20240229, dt.date(2024, 2, 29), 1700000000, 1700000000, "1:02:05", None)
    assert df.select(common.key_to_date(F.lit(20240230))).first()[0] is None
    assert df.select(common.format_duration(F.lit(90061))).first()[0] == "25:01:01"


def test_sql_functions(spark):
    common.register_sql_functions(spark)
    r = spark.sql("SELECT later_of_dates(DATE '2024-01-02', DATE '2024-01-01'), later_of_dates(DATE '2024-01-02', NULL), "
                  "clean_column_name(' Policy # Amount$? '), strip_quotes('\"a''b\" '), default_min_date()").first()
    assert tuple(r) == (dt.date(2024, 1, 2), None, "policy_num_amount", "ab", dt.date(1990, 1, 1))


def test_write_modes_and_day_reload(spark):
    root = tempfile.mkdtemp(prefix="lapidary-modes-")
    t = os.path.join(root, "t")
    assert store.write_table(spark.range(2), t, "if_empty").count() == 2
    assert store.write_table(spark.range(5), t, "if_empty").count() == 2
    assert store.write_table(spark.range(3), t, "append").count() == 5
    assert store.write_table(spark.range(1), t, "replace").count() == 1
    name = f"reload_{os.getpid()}"
    spark.sql(f"CREATE TABLE {name} (v BIGINT, d DATE) USING parquet PARTITIONED BY (d) LOCATION '{os.path.join(root, name)}'")
    rows = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2))], "v long, d date")
    for day in (dt.date(2024, 1, 1), dt.date(2024, 1, 2)):
        store.overwrite_day(spark, rows, name, "d", day)
    store.overwrite_day(spark, rows, name, "d", dt.date(2024, 1, 1))
    assert sorted(r.v for r in spark.table(name).collect()) == [1, 2]
    store.overwrite_day(spark, rows.limit(0), name, "d", dt.date(2024, 1, 2))  # an empty reload clears its day
    assert [r.v for r in spark.table(name).collect()] == [1]
    spark.sql(f"DROP TABLE {name}")


def test_json_lines_budget(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="lapidary-jl-"), "x.json")
    with open(path, "w") as fh:
        fh.write(json.dumps({"a": 1}) + "\n" + '{"a": 2' + "\n" + json.dumps({"a": 3}) + "\n")
    schema = T.StructType([T.StructField("a", T.LongType())])
    df = readers.read_json_lines(spark, path, schema, max_bad=0.5)
    assert df.filter(F.col("_corrupt_record").isNull() & F.col("a").isNotNull()).count() == 2
    with pytest.raises(RuntimeError):
        readers.read_json_lines(spark, path, schema, max_bad=0.1)


def test_merge_bundle_pivot_union(spark):
    a = spark.createDataFrame([(1, "x", 10), (2, None, 20)], "k int, name string, va int")
    b = spark.createDataFrame([(2, "y", 200), (3, "z", 300)], "k int, name string, vb int")
    merged = {r.k: (r.name, r.va, r.vb) for r in common.full_outer_merge(a, b, ["k"]).collect()}
    assert merged == {1: ("x", 10, None), 2: ("y", 20, 200), 3: ("z", None, 300)}
    kids = spark.createDataFrame([("j", 2, "b", None), ("j", 1, "a", 1.5)], "job string, pos int, name string, v double")
    bundle = common.bundle_json(kids, ["job"], ["name", "v"], order="pos").first().bundle
    assert json.loads(bundle) == {"name": ["a", "b"], "v": [1.5, None]}
    piv = common.pivot_fixed(kids, ["job"], "name", ["a", "b", "c"], [F.max("v")]).first()
    assert (piv.a, piv.b, piv.c) == (1.5, None, None)
    u = common.union_all([a.select("k", "va"), b.select("k", "vb")], fill={"va": 0})
    assert sorted((r.k, r.va, r.vb) for r in u.collect()) == [(1, 10, None), (2, 0, 200), (2, 20, None), (3, 0, 300)]

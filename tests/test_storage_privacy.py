"""Sinks, housekeeping and privacy jobs: round trips, reruns and planted subjects."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lapidary.plans import privacy, storage
from lapidary.sources.files import read_json_parts, write_json_parts
from lapidary.sources.store import VersionedTable, path_exists


def scratch(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="lapidary-test-"), name)


def test_json_parts_round_trip(spark):
    rows = [(i, f"t{i}", dt.datetime(2024, 1, 1, 0, 0, 0, i), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=7 * i), None if i % 3 else "x")
            for i in range(25)]
    df = spark.createDataFrame(rows, "id long, s string, ntz timestamp_ntz, tsz timestamp, n string")
    path = scratch("parts")
    manifest = write_json_parts(df, path, 10, "things").first()
    assert (manifest.row_count, manifest.part_count >= 3) == (25, True)
    back = read_json_parts(spark, path)
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_versioned_table_switches_after_write(spark):
    t = VersionedTable(spark, scratch("vt"))
    assert t.read() is None
    v1 = t.commit(spark.range(3))
    v2 = t.commit(spark.range(5))
    assert (v1, v2, t.read().count(), t.read(v1).count()) == (1, 2, 5, 3)
    t.drop_version(v1)
    assert not path_exists(spark, t.version_path(v1))
    with pytest.raises(PermissionError):
        VersionedTable(spark, t.root).drop_version(v2)


def test_rolling_copy_rolls_in_a_later_process(spark):
    # made up for the test: account changes of four days
    source = spark.createDataFrame([(i, dt.date(2024, 1, 1 + i // 2)) for i in range(8)], "ct_id long, load_date date")
    source = source.select("*", *[F.lit("x").alias(c) for c in privacy.ACCOUNT_OUTPUT if c not in source.columns])
    target = scratch("rolling")
    privacy.rolling_masked_copy(spark, source.filter("ct_id < 5"), target, 3, dt.date(2024, 1, 3))
    out = {r.load_date.day: (r.source_rows, r.target_rows) for r in privacy.rolling_masked_copy(spark, source, target, 2, dt.date(2024, 1, 4)).collect()}
    assert out == {3: (2, 2), 4: (2, 2)}


def test_archive_second_run_skips(spark, sf001):
    archive = scratch("archive")
    first = {r.table_name: r for r in storage.archive_tables(spark, sf001, "claim_", archive).collect()}
    second = {r.table_name: r for r in storage.archive_tables(spark, sf001, "claim_", archive).collect()}
    assert set(first) == {"claim_headers", "claim_lines"}
    assert all(not r.skipped and r.source_rows == r.archived_rows for r in first.values())
    assert all(r.skipped and r.archived_rows == first[n].archived_rows for n, r in second.items())


def test_schema_evolution_old_rows_read_null(spark):
    jobs = spark.createDataFrame([(1, "P", dt.date(2024, 1, 1), "A", "TX"), (2, "Q", dt.date(2024, 1, 2), "B", None)],
                                 "job_id long, policy_number string, bq_load_date date, agency_code string, insured_state string")
    out = {r.job_id: r for r in storage.schema_evolution_append(spark, jobs, scratch("evolve")).collect()}
    assert (out[1].agency_code, out[2].agency_code) == (None, "B")


REQUEST_SCHEMA = ("request_id long, scrub_run_id string, table_name string, primary_key01 string, entity_pk01_value string, "
                  "primary_key02 string, entity_pk02_value string, purge_flag string, purge_date string, requester_email string")


# made up for the test: due requests for account 1 and for an unknown table
ACCOUNT_REQUEST = (1, "r", "account_changes", "account_id", "1", None, None, "Y", "2024-01-01", "req@example.com")
UNKNOWN_REQUEST = (2, "r", "elsewhere", "id", "1", None, None, "Y", "2024-01-01", "req@example.com")


def test_pseudonyms_are_consistent(spark):
    # made up for the test: personal values in mixed case and a null
    rows = [(1, "Renée", "Smith", "R@X.COM", "Austin"), (2, "renée", "SMITH", "r@x.com", None), (3, "Bob", None, None, "Austin")]
    df = spark.createDataFrame(rows, "ct_id long, first_name string, last_name string, email string, city string")
    mapping = {"ct_id": "skip", "first_name": "first_name", "last_name": "last_name", "email": "email", "city": "city"}
    out = {r.ct_id: r for r in privacy.pseudonymize(df, mapping, ["ct_id", "first_name", "last_name", "email", "city"]).collect()}
    assert out[1].first_name == out[2].first_name and out[1].email == out[2].email and out[1].city == out[3].city
    assert all(r.email.count("@") == 1 for r in out.values())
    assert out[1].first_name != "Renée" and out[2].last_name != "SMITH"
    assert out[3].last_name == privacy.pseudonymize(spark.createDataFrame([(9, None)], "ct_id long, last_name string"), mapping, ["last_name"]).first()[0]


def test_pseudonyms_on_the_account_log(spark, sf001):
    src = spark.read.parquet(os.path.join(sf001, "account_changes.parquet"))
    out = privacy.run_pseudonymize_accounts(spark, sf001)
    assert out.count() == src.count() and out.columns == privacy.ACCOUNT_OUTPUT
    pairs = src.select("ct_id", "load_date", *[F.col(c).alias(f"o_{c}") for c in ("first_name", "last_name", "email", "city")]).join(
        out, ["ct_id", "load_date"])
    for c in ("first_name", "last_name", "email", "city"):
        per_value = pairs.groupBy(F.upper(F.coalesce(F.col(f"o_{c}"), F.lit("NONE")))).agg(F.count_distinct(c).alias("n"))
        assert per_value.filter("n > 1").count() == 0
    assert out.filter(F.size(F.split("email", "@")) != 2).count() == 0
    assert out.filter(F.col("phone_home") != "****").count() == 0 and out.filter(F.col("state") != "****").count() == 0


def test_json_parts_round_trip_on_clickstream(spark, sf001):
    src = spark.read.parquet(os.path.join(sf001, "web_events.parquet"))
    path = scratch("web_parts")
    manifest = write_json_parts(src, path, 5000, "web_events").first()
    assert manifest.row_count == src.count() and manifest.part_count >= 3
    back = read_json_parts(spark, path)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0

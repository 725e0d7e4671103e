"""Streams equal their batch form across restarts, repeated pulls and late pulls."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from lapidary.operators.changes import current_version
from lapidary.plans.accounts import ALL_COLUMNS, SHORT_COLUMNS
from lapidary.plans.responses import landed_response_load
from lapidary.streaming import accounts as account_stream
from lapidary.streaming import responses as response_stream

SCHEMA = ", ".join(f"{c} {'long' if c in ('ct_id', 'account_id') else 'date' if c == 'load_date' else 'timestamp_ntz' if c == 'updated_ts' else 'string'}" for c in ALL_COLUMNS)


def change(ct, key, op, day, email):
    vals = {c: None for c in ALL_COLUMNS}
    vals.update(ct_id=ct, account_id=key, sys_change_operation=op, load_date=day, email=email, updated_ts=dt.datetime.combine(day, dt.time(9)))
    return tuple(vals[c] for c in ALL_COLUMNS)


def pulls():
    d = dt.date
    return {
        d(2024, 1, 1): [change(1, 1, "I", d(2024, 1, 1), "a"), change(2, 2, "I", d(2024, 1, 1), "b")],
        d(2024, 1, 2): [change(3, 1, "U", d(2024, 1, 2), "a2"), change(4, 3, "I", d(2024, 1, 2), "c")],
        d(2024, 1, 3): [change(5, 2, "D", d(2024, 1, 3), None), change(6, 3, "U", d(2024, 1, 3), "c2"), change(7, 3, "U", d(2024, 1, 3), "c3")],
        d(2024, 1, 4): [change(8, 2, "I", d(2024, 1, 4), "b2"), change(9, 4, "I", d(2024, 1, 4), "d")],
    }


def test_stream_current_accounts_restart_repeat_late(spark):
    root = tempfile.mkdtemp(prefix="lapidary-stream-")
    landing, state, ckpt = (os.path.join(root, x) for x in ("landing", "state", "ckpt"))
    p = pulls()
    days = sorted(p)

    def land(day):
        spark.createDataFrame(p[day], SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    schema = spark.createDataFrame([], SCHEMA).schema
    for day in (days[1], days[3]):  # out of order
        land(day)
    account_stream.start_current_accounts_stream(spark, landing, state, ckpt, schema).awaitTermination()
    for day in (days[3], days[0], days[2]):  # a repeated pull, then late pulls, after a restart
        land(day)
    account_stream.start_current_accounts_stream(spark, landing, state, ckpt, schema).awaitTermination()
    got = sorted(map(tuple, account_stream.current_from_state(spark, state).select(*SHORT_COLUMNS).collect()))
    all_rows = spark.createDataFrame([r for d in days for r in p[d]], SCHEMA)
    batch = current_version(all_rows, "account_id", "load_date", days[-1], deletes="ever").select(*SHORT_COLUMNS)
    assert got == sorted(map(tuple, batch.collect()))
    assert {r[0] for r in got} == {1, 3, 4}


def test_only_small_segments_are_merged():
    assert account_stream.similar_segments([1_000_000, *[10] * 8]) == 8
    assert account_stream.similar_segments([1_000_000, *[10] * 7]) == 0
    assert account_stream.similar_segments([]) == 0


def test_stream_landed_responses_loads_each_once(spark):
    root = tempfile.mkdtemp(prefix="lapidary-stream-")
    landing, target, quarantine, ckpt = (os.path.join(root, x) for x in ("landing", "loaded", "quarantine", "ckpt"))
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # made up for the test: landed pages, some malformed on purpose
    bodies = ['{"a": 1}', "{'a': 1}", '{"a": [1, 2', '{"b": "é"}', '[1]', '{"c": null} trailing', '{"d": {"e": true}}']
    rows = [(i, "places", "/v", f"k{i}", 1, t0 + dt.timedelta(hours=13 * i), b) for i, b in enumerate(bodies)]
    schema = "response_id long, source string, endpoint string, request_key string, page_number long, landed_ts timestamp, body string"
    spark.createDataFrame(rows[:4], schema).coalesce(1).write.mode("append").parquet(landing)
    response_stream.start_landed_responses_stream(spark, landing, target, quarantine, ckpt, spark.createDataFrame([], schema).schema).awaitTermination()
    spark.createDataFrame(rows[4:], schema).coalesce(1).write.mode("append").parquet(landing)
    response_stream.start_landed_responses_stream(spark, landing, target, quarantine, ckpt, spark.createDataFrame([], schema).schema).awaitTermination()
    got = response_stream.loaded_result(spark, target, quarantine)
    assert got.count() == len(rows) and got.select("response_id").distinct().count() == len(rows)
    corrupt = {r.response_id for r in got.filter("is_corrupt").collect()}
    assert corrupt == {1, 2, 4, 5}
    batch = landed_response_load(spark, spark.createDataFrame(rows, schema), os.path.join(root, "batch"), max_bad=0.9)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))

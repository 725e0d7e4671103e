"""Generic operators against brute-force versions on small rows built here."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from lapidary.operators import changes, graph, nested, relational, scan


def test_latest_per_key_ties(spark):
    df = spark.createDataFrame([(1, 3, "a"), (1, 3, "b"), (1, 2, "c"), (2, 1, "d")], "k int, v int, s string")
    one = relational.latest_per_key(df, ["k"], [F.col("v").desc(), F.col("s").desc()])
    ties = relational.latest_per_key(df, ["k"], [F.col("v").desc()], keep_ties=True)
    assert sorted(map(tuple, one.collect())) == [(1, 3, "b"), (2, 1, "d")]
    assert sorted(r.s for r in ties.collect()) == ["a", "b", "d"]


def test_band_lookup_broadcast_and_bucketed_agree(spark):
    bands = spark.createDataFrame([(0.0, 10.0, 1), (10.0, 20.0, 2), (25.0, 1e9, 3)], "band_min double, band_max double, rank int")
    vals = spark.createDataFrame([(None if v is None else float(v),) for v in [-1, 0, 5, 10, 15, 20, 22, 25, 1e8, None]], "v double")
    a = relational.band_lookup(vals, F.col("v"), bands, ["rank"])
    b = relational.band_lookup(vals, F.col("v"), bands, ["rank"], max_bands=1)
    assert "Join" not in a._jdf.queryExecution().executedPlan().toString()
    expect = [(-1.0, None), (0.0, 1), (5.0, 1), (10.0, 1), (15.0, 2), (20.0, 2), (22.0, None), (25.0, 3), (1e8, 3), (None, None)]
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, a.collect()), key=key) == expect
    assert sorted(map(tuple, b.collect()), key=key) == expect


def test_densify_months(spark):
    df = spark.createDataFrame([("A", dt.date(2024, 10, 1), 5), ("A", dt.date(2024, 12, 1), 7)], "k string, m date, x int")
    out = relational.densify_months(df, ["k"], "m", dt.date(2025, 1, 1), ["x"])
    assert sorted((r.m.month, r.x) for r in out.collect()) == [(1, 0), (10, 5), (11, 0), (12, 7)]


def change_rows():
    d = dt.date
    return [
        # key 1: insert, update, later delete then re-insert
        (1, 10, "I", d(2024, 1, 1), "a"), (1, 11, "U", d(2024, 1, 2), "b"), (1, 12, "D", d(2024, 2, 1), None), (1, 13, "I", d(2024, 3, 1), "c"),
        # key 2: two rows on its newest day, re-landed copy of change 21
        (2, 20, "I", d(2024, 1, 5), "x"), (2, 21, "U", d(2024, 1, 6), "y"), (2, 22, "U", d(2024, 1, 6), "z"), (2, 21, "U", d(2024, 1, 7), None),
        # key 3: deleted on its newest day before as_of
        (3, 30, "I", d(2024, 1, 1), "p"), (3, 31, "D", d(2024, 1, 3), None),
    ]


SCHEMA = "account_id long, ct_id long, sys_change_operation string, load_date date, email string"


def test_current_version_modes(spark):
    log = spark.createDataFrame(change_rows(), SCHEMA)
    ever = changes.current_version(log, "account_id", "load_date", dt.date(2024, 1, 31), deletes="ever")
    latest = changes.current_version(log, "account_id", "load_date", dt.date(2024, 3, 31), deletes="latest")
    assert sorted((r.account_id, r.ct_id) for r in ever.collect()) == [(2, 21)]
    assert sorted((r.account_id, r.ct_id) for r in latest.collect()) == [(1, 13), (2, 21)]


def test_merge_changes_idempotent_and_order_free(spark):
    rows = change_rows()
    cols = ["account_id", "ct_id", "sys_change_operation", "load_date", "email"]
    full = changes.latest_change(spark.createDataFrame(rows, SCHEMA), "account_id", "ct_id", cols)
    rnd = random.Random(3)
    for _ in range(3):
        shuffled = rows[:]
        rnd.shuffle(shuffled)
        state = None
        for chunk in (shuffled[:4], shuffled[4:], shuffled[2:6]):
            batch = spark.createDataFrame(chunk, SCHEMA)
            state = changes.latest_change(batch, "account_id", "ct_id", cols) if state is None else changes.merge_changes(state, batch, "account_id", "ct_id", cols)
        assert sorted(map(tuple, state.select(*cols).collect())) == sorted(map(tuple, full.select(*cols).collect()))
    # a re-landed change applies as its first landing
    assert [r.email for r in full.collect() if r.account_id == 2] == ["z"]


def test_running_change_count_matches_sequential_scan(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        user = "hot" if i % 3 else f"u{i % 7}"  # one key holds two thirds of the rows
        rows.append((user, i, rnd.choice(["a", "b", None]), rnd.random() < 0.1))
    df = spark.createDataFrame(rows, "u string, t int, z string, start boolean")
    out = scan.running_change_count(df, "u", [F.col("t")], F.col("start"), ["z"], "seg")
    got = {(r.u, r.t): r.seg for r in out.collect()}
    expect = {}
    for u in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == u), key=lambda r: r[1])
        n, prev = 1, None
        for j, r in enumerate(seq):
            changed = j > 0 and prev is not None and r[2] is not None and prev != r[2]
            n += int(bool(r[3]) or changed)
            expect[(u, r[1])] = n
            prev = r[2]
    assert got == expect


def test_carry_last_known_matches_sequential_scan(spark):
    rnd = random.Random(5)
    rows = [("hot" if i % 4 else "cold", i, rnd.choice([None, None, "c1", "c2"])) for i in range(300)]
    out = scan.carry_last_known(spark.createDataFrame(rows, "u string, t int, v string"), "u", [F.col("t")], "v", "carried")
    got = {(r.u, r.t): r.carried for r in out.collect()}
    last = {}
    for u, t, v in sorted(rows, key=lambda r: r[1]):
        if v is not None:
            last[u] = v
        assert got[(u, t)] == last.get(u)


def test_components_match_union_find(spark):
    rnd = random.Random(2)
    rows = [(i, rnd.choice([None, "x", "y", "z", f"solo{i}"]), rnd.choice([None, "p1", "p2", f"q{i}"])) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    out = {r.id: (r.component, r.component_size) for r in graph.components_by_shared_values(df, "id", ["a", "b"]).collect()}
    parent = {i: i for i, _, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for col in (1, 2):
        first = {}
        for r in rows:
            if r[col] is None:
                continue
            if r[col] in first:
                a, b = find(first[r[col]]), find(r[0])
                parent[max(a, b)] = min(a, b)
            else:
                first[r[col]] = r[0]
    comps = {}
    for i in parent:
        comps.setdefault(find(i), []).append(i)
    for members in comps.values():
        for i in members:
            assert out[i] == (min(members), len(members))


def test_flatten_struct(spark):
    df = spark.createDataFrame([(1, {"a": {"b": 1}, "c": [{"d": "x"}, {"d": "y"}]}), (2, {"a": None, "c": []})],
                               "id int, doc struct<a: struct<b: int>, c: array<struct<d: string>>>")
    out = nested.flatten_struct(df, "doc", ["id"])
    assert out.columns == ["id", "a_b", "c_0_d", "c_1_d"]
    assert sorted(map(tuple, out.collect())) == [(1, 1, "x", "y"), (2, None, None, None)]


def test_previous_values_matches_lag(spark):
    rnd = random.Random(9)
    rows = [("hot" if i % 5 else f"k{i % 3}", i, rnd.choice(["a", "b", None])) for i in range(300)]
    out = scan.previous_values(spark.createDataFrame(rows, "k string, t int, v string"), "k", [F.col("t")], ["v"])
    got = {(r.k, r.t): r.prev_v for r in out.collect()}
    last = {}
    for k, t, v in sorted(rows, key=lambda r: r[1]):
        assert got[(k, t)] == last.get(k)
        last[k] = v


def test_components_on_a_long_chain(spark):
    # a chain of 64 records linked alternately by two attributes
    rows = [(i, f"a{(i + 1) // 2}", f"b{i // 2}") for i in range(64)]
    out = graph.components_by_shared_values(spark.createDataFrame(rows, "id long, a string, b string"), "id", ["a", "b"])
    assert {(r.component, r.component_size) for r in out.collect()} == {(0, 64)}

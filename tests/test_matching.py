"""Fuzzy matching jobs against a brute-force Python version over all pairs of the firm table."""

from __future__ import annotations

import datetime as dt

import os
import re
import unicodedata

import pytest

from lapidary.plans import firms

STATE_NAMES = {"texas": "TX", "new york": "NY", "illinois": "IL", "california": "CA", "florida": "FL", "ohio": "OH", "arizona": "AZ",
               "washington": "WA", "new jersey": "NJ", "colorado": "CO", "massachusetts": "MA", "wisconsin": "WI", "minnesota": "MN",
               "georgia": "GA", "pennsylvania": "PA"}


def prep(s):
    if s is None:
        return None
    out = "".join(ch if (unicodedata.category(ch)[0] == "L" or unicodedata.category(ch) == "Nd") else " " for ch in s.lower())
    return re.sub(" +", " ", out).strip()


def lcs(a, b):
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b):
            cur.append(prev[j] + 1 if x == y else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def ratio(a, b):
    t = len(a) + len(b)
    return 0 if t == 0 else int(200 * lcs(a, b) / t + 0.5)


def partial(a, b):
    s, l = sorted([a, b], key=len)
    if not s:
        return 0
    return max(ratio(s, l[i:i + len(s)]) for i in range(len(l) - len(s) + 1))


def token_sort(a, b):
    return ratio(" ".join(sorted(a.split())), " ".join(sorted(b.split())))


def token_set(a, b):
    x, y = set(a.split()), set(b.split())
    i = " ".join(sorted(x & y))
    s2 = (i + " " + " ".join(sorted(x - y))).strip()
    s3 = (i + " " + " ".join(sorted(y - x))).strip()
    return max(ratio(i, s2), ratio(i, s3), ratio(s2, s3))


def zip5(pc):
    if pc is None:
        return None
    pc = re.sub(r"\.0$", "", pc)
    return pc[:5].rjust(5, "0")


@pytest.fixture(scope="module")
def records(spark, sf001):
    return [r.asDict() for r in spark.read.parquet(os.path.join(sf001, "firm_records.parquet")).collect()]


def test_name_similarity_scores(spark, sf001, records):
    got = {(r.record_id_a, r.record_id_b): tuple(r)[2:] for r in firms.run_name_similarity_scores(spark, sf001).collect()}
    expect = {}
    for a in records:
        for b in records:
            if a["record_id"] < b["record_id"] and zip5(a["postal_code"]) is not None and zip5(a["postal_code"]) == zip5(b["postal_code"]):
                na, nb = prep(a["business_name"]), prep(b["business_name"])
                expect[(a["record_id"], b["record_id"])] = (ratio(na, nb), partial(na, nb), token_sort(na, nb), token_set(na, nb),
                                                            ratio(prep(a["address_line1"]), prep(b["address_line1"])))
    assert got == expect


def test_match_directory(spark, sf001, records):
    got = {r.record_id: (r.directory_record_id, r.name_token_set, r.address_ratio) for r in firms.run_match_directory(spark, sf001).collect()}
    expect = {}
    dirs = [d for d in records if d["source_system"] == "directory"]
    for r in records:
        if r["source_system"] == "directory" or zip5(r["postal_code"]) is None:
            continue
        best = None
        for d in dirs:
            if zip5(d["postal_code"]) != zip5(r["postal_code"]):
                continue
            na, nb = prep(r["business_name"]), prep(d["business_name"])
            aa, ab = prep(r["address_line1"]), prep(d["address_line1"])
            skip = (r["reliability"] or 0) > 90 or not any(unicodedata.category(c)[0] == "L" for c in (r["business_name"] or ""))
            name_ok = ratio(na, nb) >= 70 or partial(na, nb) >= 75 or token_set(na, nb) >= 58
            addr_ok = ratio(aa, ab) >= 70 or token_set(aa, ab) >= 80
            if addr_ok and (skip or name_ok):
                cand = (-token_set(na, nb), -ratio(aa, ab), d["record_id"])
                best = cand if best is None or cand < best else best
        if best is not None:
            expect[r["record_id"]] = (best[2], -best[0], -best[1])
    assert got == expect


def test_best_fuzzy_match(spark, sf001, records):
    got = {r.member_record_id: (r.customer_record_id, r.score) for r in firms.run_best_fuzzy_match(spark, sf001).collect()}

    def code(s):
        s = (s or "").strip()
        return STATE_NAMES.get(s.lower(), s).upper()

    members = [r for r in records if r["source_system"] == "trade_assoc"]
    customers = [r for r in records if r["source_system"] == "crm"]
    expect = {}
    for m in members:
        nm = prep(m["business_name"])
        block = [c for c in customers if code(c["state"]) == code(m["state"]) and prep(c["business_name"])[:1] == nm[:1]]
        scored = [(token_set(nm, prep(c["business_name"])), partial(nm, prep(c["business_name"])), c) for c in block]
        by_set = sorted(scored, key=lambda t: (-t[0], t[2]["record_id"]))[:10]
        by_partial = sorted(scored, key=lambda t: (-t[1], t[2]["record_id"]))[:10]
        short = {t[2]["record_id"]: t for t in by_set + by_partial}
        best = None
        for cid, (ts, pa, c) in short.items():
            score = (20 * (ts + pa) + 25 * ratio(prep(m["address_line1"]), prep(c["address_line1"])) + 3500) / 100.0
            if score > 80 and (best is None or (-score, cid) < (-best[1], best[0])):
                best = (cid, score)
        if best:
            expect[m["record_id"]] = best
    assert got == expect


def test_entity_key_registry(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    cols = "record_id long, source_system string, source_key string, business_name string, address_line1 string, postal_code string, external_place_id string, loaded_ts timestamp"
    first = spark.createDataFrame([(1, "crm", "a", "Gem Co", "1 Main St", "60601", "plc_1", t), (2, "crm", "b", "Ring Shop", "2 Oak Ave", "60601", None, t)], cols)
    reg1, changes1 = firms.resolve_entity_keys(first, spark.createDataFrame([], firms.REGISTRY_SCHEMA))
    assert changes1.count() == 0 and reg1.count() == 2
    later = t + dt.timedelta(days=1)
    second = first.unionByName(spark.createDataFrame([
        (3, "directory", "c", "Gem Company", "1 Main Street", "60601", "plc_1", later),   # same place, new source: reuses the key
        (4, "crm", "a", "Gem Co", "1 Main St", "60601", "plc_9", later),               # a registered record whose id changed
    ], cols))
    reg2, changes2 = firms.resolve_entity_keys(second, reg1)
    keys = {(r.source_system, r.source_key): r for r in reg2.collect()}
    assert keys[("directory", "c")].place_key == keys[("crm", "a")].place_key and keys[("directory", "c")].key_source == "registry"
    assert [(r.old_external_place_id, r.new_external_place_id) for r in changes2.collect()] == [("plc_1", "plc_9")]
    assert reg2.filter(F.col("source_key") == "a").count() == 1


def test_market_penetration_from_matches(spark, sf001, records):
    from lapidary.functions.cleanse import REGION_CODES

    names = {k.lower(): v for k, v in REGION_CODES.items()}
    matched = {r.member_record_id for r in firms.run_best_fuzzy_match(spark, sf001).collect()}
    groups = {}
    for r in records:
        if r["source_system"] != "trade_assoc":
            continue
        s = r["state"].strip() if r["state"] is not None else None
        code = None if s is None else names.get(s.lower(), s).upper()
        g = groups.setdefault(code, [0, 0])
        g[0] += 1
        g[1] += r["record_id"] in matched
    got = {r.state_code: (r.members, r.matched, r.penetration) for r in firms.run_market_penetration(spark, sf001).collect()}
    assert got == {k: (m, n, n / m) for k, (m, n) in groups.items()}


def test_match_enrollments(spark, sf001, records):
    from lapidary.plans import marketing

    got = {r.enrollment_id: (r.location_id, r.address_partial) for r in marketing.run_match_enrollments(spark, sf001).collect()}
    locations = [r for r in records if r["source_system"] == "policy_admin"]
    expect = {}
    for e in records:
        if e["source_system"] != "partner_portal":
            continue
        best = None
        for loc in locations:
            if zip5(e["postal_code"]) is None or zip5(loc["postal_code"]) != zip5(e["postal_code"]):
                continue
            score = partial(prep(e["address_line1"]), prep(loc["address_line1"]))
            if best is None or (-score, loc["record_id"]) < (-best[1], best[0]):
                best = (loc["record_id"], score)
        if best and best[1] > 50:
            expect[e["record_id"]] = best
    assert got == expect


def test_address_change_match(spark, sf001):
    import datetime as dt

    from lapidary.plans import marketing

    rows = [r.asDict() for r in spark.read.parquet(os.path.join(sf001, "account_changes.parquet")).collect()]
    fields = ["address_line1", "city", "state", "postal_code"]
    held_day = dt.date(2024, 6, 30)
    held = {}
    for r in sorted(rows, key=lambda r: (r["ct_id"], -r["load_date"].toordinal())):
        if r["load_date"] <= held_day:
            held[r["account_id"]] = r
    held = {k: v for k, v in held.items() if v["sys_change_operation"] != "D"}
    expect = {}
    by_key = {}
    for r in rows:
        if r["sys_change_operation"] != "D":
            by_key.setdefault(r["account_id"], []).append(r)
    text = lambda v: "" if v is None else v
    for key, seq in by_key.items():
        seq.sort(key=lambda r: (r["ct_id"], r["load_date"]))
        for prev, cur in zip(seq, seq[1:]):
            old = "|".join(text(prev[f]) for f in fields)
            new = "|".join(text(cur[f]) for f in fields)
            if cur["load_date"] > held_day and old != new and key in held:
                h = held[key]
                score = lambda a, b: None if a is None or b is None else token_sort(prep(a), prep(b))
                new_ok = all((score(cur[f], h[f]) or 0) >= 60 if score(cur[f], h[f]) is not None else False for f in fields)
                old_ok = all((score(prev[f], h[f]) or 0) >= 60 if score(prev[f], h[f]) is not None else False for f in fields)
                expect[(key, cur["ct_id"], cur["load_date"])] = (old_ok, new_ok)
    got = {(r.account_id, r.ct_id, r.load_date): (r.old_matches_held, r.new_matches_held) for r in marketing.run_address_change_match(spark, sf001).collect()}
    assert got == expect


def test_crosswalk_links_records_to_place_documents(spark, sf001):
    """The store and its place are made up for this test."""
    schema = spark.read.parquet(f"{sf001}/firm_records.parquet").schema
    firm = dict.fromkeys(schema.names) | {"record_id": 1, "source_system": "crm", "source_key": "c1", "business_name": "Facet Gallery", "address_line1": "607 2nd Ave",
                                          "postal_code": "85260", "loaded_ts": dt.datetime(2024, 1, 1)}
    places = spark.createDataFrame([("plc_7", 1, "Facet Gallery", "607", "2nd Ave", "85260")], "place_id string, response_id long, name string, street_number string, route string, postal_code string")
    row, = firms.firm_identity_crosswalk(spark.createDataFrame([firm], schema), places).collect()
    assert (row.place_id, row.key_source, row.directory_record_id) == ("plc_7", "place", None)


def test_market_penetration_scores_no_whole_blocks(spark, monkeypatch):
    def refuse(*names):
        raise AssertionError("all pairs of a block are scored")

    monkeypatch.setattr(firms, "fuzzy_scores", refuse)
    # businesses made up for this test
    names = [(i, "trade_assoc", f"Golden Carat {i % 7}", "1 Main St", "OH") for i in range(30)]
    names += [(100 + i, "crm", f"golden carat {i % 5}", "1 Main St", "Ohio") for i in range(30)]
    names += [(200, "trade_assoc", "Zircon", "2 Elm St", "OH"), (201, "trade_assoc", "Golden Carat 1", "1 Main St", "IL")]
    df = spark.createDataFrame(names, "record_id long, source_system string, business_name string, address_line1 string, state string")
    got = {tuple(r) for r in firms.market_penetration(df, firms.best_fuzzy_match(df)).collect()}
    assert got == {("OH", 31, 30, 30 / 31), ("IL", 1, 0, 0.0)}

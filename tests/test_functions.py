"""Column expressions checked on small rows built here, including odd values."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from lapidary.functions import cleanse, events, keys
from lapidary.functions.similarity import lcs_length, partial_ratio, ratio, token_set_ratio, token_sort_ratio


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_null_sentinels(spark):
    values = ["", " ", "-", "/", "ZZ", "(not set)", "(direct)", "None", "NAN", "na", "NULL", "?", "N/A", " none", "x", None]
    out = one_col(spark, values, cleanse.null_sentinels)
    assert out == [None] * 10 + ["NULL", "?", "N/A", " none", "x", None]


def test_scrub_text_steps_and_idempotence(spark):
    values = ["[u'Ring', u'Watch']", "b'Necklace'", "Ring\\x41,Band", "a\\nb", "{$100}", "http://x.com/(a)", "Ring, Band ", None]
    once = one_col(spark, values, cleanse.scrub_text)
    assert once[:5] == ["Ring,Watch", "Necklace", "Ring,Band", "a b", "100"]
    assert once[5] == "http://x.com/(a)" and once[7] is None
    twice = one_col(spark, once, cleanse.scrub_text)
    assert twice == once


def test_region_code(spark):
    out = one_col(spark, ["Texas", " new york ", "QUEBEC", "tx", "Tex", "Nowhere Land", None, "Ontario"], cleanse.region_code)
    assert out == ["TX", "NY", "QC", "TX", "Tex", "Nowhere Land", None, "ON"]


def test_identifier_repair(spark):
    df = spark.createDataFrame([("60601.0",), ("601",), ("60601-123",), ("1200.0",), ("123456",), (None,)], "v string")
    rows = df.select(cleanse.zip5(F.col("v")), cleanse.zip4(F.col("v")), cleanse.pad_left(cleanse.strip_float_suffix(F.col("v")), 8)).collect()
    assert [tuple(r) for r in rows] == [
        ("60601", None, "00060601"), ("00601", None, "00000601"), ("60601", "0123", "60601-123"),
        ("01200", None, "00001200"), ("123456", None, "00123456"), (None, None, None),
    ]


def test_parse_date_text_rejects_bad_dates(spark):
    values = ["2001-02-28", "02/28/2001", "2001-02-30", "00/00/0000", "2001-2-3", " 2001-02-28 ", "nan", "", None]
    out = one_col(spark, values, cleanse.parse_date_text)
    d = dt.date(2001, 2, 28)
    assert out == [d, d, None, None, None, d, None, None, None]


def test_age_in_years(spark):
    df = spark.createDataFrame([(dt.date(2000, 3, 1), dt.datetime(2024, 2, 29, 10)), (dt.date(2000, 3, 1), dt.datetime(2024, 3, 2))], "b date, t timestamp_ntz")
    assert [r[0] for r in df.select(cleanse.age_in_years(F.col("b"), F.col("t"))).collect()] == [23, 24]


def test_keys_match_hashlib(spark):
    df = spark.createDataFrame([("J1", "AG1", "a", None, "b"), ("J2", None, None, None, None)], "j string, ag string, p1 string, p2 string, p3 string")
    rows = df.select(
        keys.hash_key(F.lit("GWPC"), F.col("j")), keys.hash_key(F.lit("GWPC"), F.col("j"), F.col("ag")),
        keys.content_key(F.col("p1"), F.col("p2"), F.col("p3")),
    ).collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert rows[0][0] == sha("GWPC_J1") and rows[0][1] == sha("GWPC_J1_AG1")
    assert rows[0][2] == base64.b64encode(hashlib.sha256(b"a b").digest()).decode()
    assert rows[1][1] is None and rows[1][2] is None


def test_canonical_event_law(spark):
    raw = ["page_view", " Page View ", "PAGE  VIEW", "quote_started", "Application_Finished ", "email open", "mystery event"]
    out = one_col(spark, raw, events.canonical_event)
    assert out == ["Page View", "Page View", "Page View", "Quote Started", "Application Finished", "Email Open", "mystery event"]


def test_url_parts(spark):
    url = "https://x.test/apply/policy/24-000000142/edit%20now?UTM_Source=Face+book&utm_source=dup&utm_medium=e%2Dmail&x#frag"
    df = spark.createDataFrame([(url,), ("https://x.test/",), ("not a url",)], "u string")
    p = events.url_query_params(F.col("u"))
    segs = F.split(events.url_path(F.col("u")), "/")
    rows = df.select(events.first_param(p, "utm_source"), events.first_param(p, "utm_medium"), events.url_path(F.col("u")),
                     events.segment_after(segs, "policy", 1), events.segment_after(segs, "policy", 2)).collect()
    assert tuple(rows[0]) == ("Face+book", "e-mail", "/apply/policy/24-000000142/edit now", "24-000000142", "edit now")
    assert tuple(rows[1]) == (None, None, "/", None, None)


@pytest.mark.parametrize("wall,utc", [
    ("2024-03-10 02:30:00", "2024-03-10 08:30:00"),  # spring-forward gap: read at standard time
    ("2024-11-03 01:30:00", "2024-11-03 06:30:00"),  # repeated hour: the earlier (daylight) instant
    ("2024-07-01 12:00:00.123456", "2024-07-01 17:00:00.123456"),
    ("2024-01-15 23:59:59", "2024-01-16 05:59:59"),
])
def test_wall_clock_to_utc(spark, wall, utc):
    df = spark.createDataFrame([(wall,)], "w string").select(F.col("w").cast("timestamp_ntz").alias("w"))
    got = df.select(F.unix_micros(events.wall_clock_to_utc(F.col("w"), "America/Chicago"))).first()[0]
    expect = dt.datetime.fromisoformat(utc).replace(tzinfo=dt.timezone.utc)
    assert got == int(expect.timestamp()) * 1_000_000 + expect.microsecond


def lcs_brute(a, b):
    m = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a)):
        for j in range(len(b)):
            m[i + 1][j + 1] = m[i][j] + 1 if a[i] == b[j] else max(m[i][j + 1], m[i + 1][j])
    return m[-1][-1]


def test_fuzzy_scores_against_brute_force():
    import random

    rnd = random.Random(7)
    for _ in range(500):
        a = "".join(rnd.choice("ab cé") for _ in range(rnd.randint(0, 14)))
        b = "".join(rnd.choice("abd cé") for _ in range(rnd.randint(0, 14)))
        assert lcs_length(a, b) == lcs_brute(a, b)
        total = len(a) + len(b)
        expect = 0 if total == 0 else int(200 * lcs_brute(a, b) / total + 0.5)
        assert ratio(a, b) == expect
        short, long_ = sorted([a, b], key=len)
        windows = [long_[i:i + len(short)] for i in range(len(long_) - len(short) + 1)] if short else []
        assert partial_ratio(a, b) == max([ratio(short, w) for w in windows], default=0)


def test_token_scores():
    assert token_sort_ratio("gold ring co", "co ring gold") == 100
    assert token_set_ratio("diamond row fine", "diamond row") == 100
    assert ratio("", "") == 0 and partial_ratio("", "abc") == 0


def test_best_names_without_scoring_all(monkeypatch):
    import random

    from lapidary.functions import similarity

    rng = random.Random(5)
    words = ["golden", "carat", "lumen", "estate", "facet", "gallery", "co", "llc", "inc", "ørsted", "row", "x" * 40]
    names = sorted({" ".join(rng.choices(words, k=rng.randrange(1, 6))) for _ in range(400)} | {"", "co co"})
    numbers = rng.sample(range(10_000), len(names))
    for name in [*rng.sample(names, 25), "", "co", "zzz", "golden llc ørsted"]:
        scored = [(token_set_ratio(name, other), partial_ratio(name, other), number, other) for other, number in zip(names, numbers)]
        best = sorted(scored, key=lambda r: (-r[0], r[2]))[:7] + sorted(scored, key=lambda r: (-r[1], r[2]))[:7]
        known = similarity.Names(names, numbers)
        assert {known.names[i]: scores for i, scores in known.best(name, 7).items()} == {r[3]: r[:2] for r in best}

    calls = []
    monkeypatch.setattr(similarity, "partial_ratio", lambda *of: calls.append(of) or partial_ratio(*of))
    similarity.Names(names, numbers).best("golden carat facet llc", 7)
    assert len(calls) < len(names) / 2


def test_partial_scores_are_taken_for_many_names_at_once(monkeypatch):
    from lapidary.functions import similarity

    names = [f"{a} {b} {c} co" for a in ("golden", "gilded", "grand") for b in ("carat", "lumen", "estate", "facet") for c in ("gallery", "row", "opal")]
    names += ["g", "golden carat " + "x" * 80]
    want = {name: partial_ratio("golden carat row", name) for name in names}
    monkeypatch.setattr(similarity, "partial_ratio", lambda *of: pytest.fail("names are scored one by one"))
    known = similarity.Names(names, list(range(len(names))))
    got = {known.names[i]: partial for i, (_, partial) in known.best("golden carat row", 5).items()}
    assert sorted(got.values())[-5:] == sorted(want.values())[-5:] and all(want[name] == partial for name, partial in got.items())


def test_fuzzy_udf_nulls(spark):
    from lapidary.functions.similarity import fuzzy_scores, prepare

    df = spark.createDataFrame([("The Gold, Co.", "gold co"), (None, "x")], "a string, b string")
    rows = df.select(fuzzy_scores(prepare(F.col("a")), prepare(F.col("b"))).alias("s")).collect()
    assert rows[0]["s"]["token_set"] == 100 and rows[1]["s"]["ratio"] is None


def test_normalize_column_names():
    names = ["Account #", "First Name", "E-mail?", "Price $", "account_num", "First  Name", "", "a_1", "a", "a"]
    assert cleanse.normalize_column_names(names) == [
        "account_num", "first_name", "e_mail", "price", "account_num_1", "first_name_1", "column", "a_1", "a", "a_2"]

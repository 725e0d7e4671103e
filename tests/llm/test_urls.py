import random

from pyspark.sql import functions as F

from lapidary.llm.urls import RULES, Rule, filter_urls


def judged(spark, urls, rules=RULES):
    df = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "id long, url string, _host string").withColumn("rule", F.lit("old"))
    return [tuple(r) for r in filter_urls(df, rules).orderBy("id").select("host", "path", "rule", "verdict", "_host").collect()]


def test_hosts_paths_and_rules(spark):
    cases = {
        "http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de/1#en": ("example.net", "/de/1", "net/", "block"),
        "https://x.example.com/de/": ("x.example.com", "/de/", "example.com/de/", "block"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "ftp://news.org/fr/a/b://c": ("news.org", "/fr/a/b://c", "org/fr/", "allow"),
        "http://example.net": ("example.net", "", None, None),
        "http://É.net?q": ("É.net", "", None, None),
        "http:/net/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
        "http://a.net/" + "9" * 100_000: ("a.net", "/" + "9" * 100_000, "net/", "block"),
    }
    for found, wanted in zip(judged(spark, list(cases)), cases.values()):
        assert found[:3] == wanted[:3] and found[3] in {"allow", "block"} and (wanted[3] is None or found[3] == wanted[3])
        assert found[4] == "mine"


def test_without_both_verdicts_the_rest_is_allowed(spark):
    assert [row[3] for row in judged(spark, ["http://a.net/", "http://b.com/"])] == ["block", "allow"]
    assert judged(spark, []) == []


def test_trees_tell_held_out_addresses_apart(spark):
    """Rules cover half of the hosts; the other half looks alike and is judged by the trees."""
    dice, urls, truth = random.Random(5), [], []
    for i in range(1200):
        spam = i % 2 == 0
        word = "".join(dice.choices("abcdefgh0123456789" if spam else "aeiounrst", k=18 if spam else 7))
        known = "known" if i % 4 < 2 else "other"
        path = f"/x{i}?" + "&".join(f"p{k}={dice.random()}" for k in range(5)) if spam else f"/news/{dice.choice('abc')}/story"
        urls.append(f"http://{word}.{'bad' if spam else 'good'}-{known}.com{path}")
        truth.append("block" if spam else "allow")
    found = judged(spark, urls, [Rule("block", "bad-known.com"), Rule("allow", "good-known.com")])
    held_out = [(row[3], wanted) for row, wanted in zip(found, truth) if row[2] is None]
    assert len(held_out) == 600 and sum(a == b for a, b in held_out) >= 570

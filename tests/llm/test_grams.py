"""The n-gram join against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from lapidary.llm import grams
from lapidary.llm.components import components


def brute_force(rows, n: int = 5, percent: int = 75) -> set[tuple]:
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        width = min(n, len(words))
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set())
    root = list(range(len(rows)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                root[find(i)] = find(j)
    smallest: dict[int, int] = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[find(i)] = min(doc_id, smallest.get(find(i), doc_id))
    return {(doc_id, len(sets[i]), smallest.get(find(i), doc_id)) for i, (doc_id, _) in enumerate(rows)}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(300)]
    made = [(None, "no id here but words enough"), (1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "One  TWO"), (6, "one two three"), (7, "a b\xa0c"), (8, "a b c")]
    passage = rng.choices(vocabulary, k=40)
    for base in range(30):
        words = rng.choices(vocabulary, k=rng.randrange(5, 120)) + (passage if base % 3 == 0 else [])
        for _ in range(rng.randrange(1, 12)):
            copy = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 18)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            made.append((100 + len(made) * 7 % 1000, " ".join(copy)))
    return [*made, made[-1], made[20]]


def test_groups_equal_those_of_all_pairs(spark, rows):
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    out = [tuple(r) for r in grams.similar_groups(df).collect()]
    assert len(out) == len(rows) and set(out) == brute_force(rows)


@pytest.mark.parametrize("listed", [True, False])
def test_large_tables_stay_off_the_driver(spark, rows, monkeypatch, listed):
    def refuse(frame):
        raise AssertionError("a table over the limit was broadcast")

    monkeypatch.setattr(grams, "BROADCAST_LINKS", -1)
    monkeypatch.setattr(grams.F, "broadcast", refuse)
    if not listed:
        monkeypatch.setattr(grams, "few_numbers", lambda frame: None)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in grams.similar_groups(df).collect()} == brute_force(rows)


def test_the_full_join_alone_finds_all_links(spark, rows, monkeypatch):
    monkeypatch.setattr(grams, "PARTNERS", 1)
    monkeypatch.setattr(grams, "ROUNDS", 0)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in grams.similar_groups(df).collect()} == brute_force(rows)


def test_versions_that_differ_too_much_are_told_apart_before_they_are_compared():
    rng = random.Random(5)
    base = [f"w{i}" for i in range(400)]
    versions = [" ".join(rng.choice(base) if rng.random() < 0.06 else word for word in base) for _ in range(60)]
    sets = [grams.gram_hashes(text.encode(), 5) for text in versions]
    bits = [[int(b) & (1 << 64) - 1 for b in row] for row in grams.parities(sets)]
    pairs = passed = 0
    for i, x in enumerate(sets):
        for j in range(i):
            common, sizes = len(set(x.tolist()) & set(sets[j].tolist())), len(x) + len(sets[j])
            near = 175 * sum((a ^ b).bit_count() for a, b in zip(bits[i], bits[j])) <= 25 * sizes
            similar = 100 * common >= 75 * (sizes - common)
            assert near or not similar
            pairs, passed = pairs + (not similar), passed + (near and not similar)
    assert pairs > 1500 and passed < pairs / 50


def test_few_links_take_few_tasks(spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        links = spark.createDataFrame([(5, 4), (4, 3), (9, 8), (3, 2), (7, 7)], "a long, b long")
        for most in (0, 100):
            found = components(links, most=most)
            assert found.rdd.getNumPartitions() == 1
            assert sorted(map(tuple, found.collect())) == [(2, 2), (3, 2), (4, 2), (5, 2), (8, 8), (9, 8)]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_one_document_of_each_group_stays(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r.doc_id for r in grams.one_of_each(df).collect()]
    expected = [i for i, _, component in brute_force(rows) if i is not None and i == component]
    assert sorted(i for i in kept if i is not None) == sorted(set(expected)) and None in kept
    assert grams.one_of_each(df.limit(0)).count() == 0


def test_other_texts_under_the_same_id_stay(spark):
    a, b, c = (" ".join(f"{letter}{i}" for i in range(20)) for letter in "abc")
    rows = [(3, b), (7, a), (7, b), (9, c), (9, c), (None, c), (1, ""), (1, "")]
    kept = grams.one_of_each(spark.createDataFrame(rows, "doc_id long, _row string"), text="_row")
    assert sorted(map(tuple, kept.collect())) == [(1, ""), (1, ""), (3, b), (7, a), (9, c)]


def test_shared_grams_across_batches():
    import numpy as np
    import pyarrow as pa

    rng = random.Random(2)
    rows = sorted((g, n, 10 * n) for g in range(60) for n in rng.choices(range(9), k=rng.choice([1, 1, 2, 5])))
    for size in (1, 2, 3, 1000):
        batches = [pa.RecordBatch.from_arrays([pa.array(np.array(c)) for c in zip(*rows[i : i + size])], names=["gram", "node", "place"]) for i in range(0, len(rows), size)]
        out = sorted(tuple(r.values()) for b in grams._runs(iter(batches)) for r in b.to_pylist())
        nodes = {g: sorted({n for h, n, _ in rows if h == g}) for g in range(60)}
        assert out == [(g, n, 10 * n, ns[0], 10 * ns[0]) for g, ns in nodes.items() if len(ns) > 1 for n in ns]

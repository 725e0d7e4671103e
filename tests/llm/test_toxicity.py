"""The term automaton against edit distances, and the model on made-up labelled rows."""

from __future__ import annotations

import random

import pandas as pd

from lapidary.llm import toxicity


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_automaton_equals_edit_distance():
    terms = ["abcab", "abcde", "bbbbbb", "cab", "dddaa*"]
    automaton, rng = toxicity.TermAutomaton(terms), random.Random(3)
    words = {"".join(rng.choices("abcd", k=rng.randrange(1, 9))) for _ in range(20000)} | {"abcde", "dddaab", "cab", "xabcde", ""}
    for word in words:
        near = {(t, distance(word, t)) for t in terms if t[-1] != "*" and distance(word, t) <= (len(t) >= toxicity.SHORTEST_MISSPELLED)}
        if word.startswith("dddaa"):
            near = {x for x in near if not x[1]} | {("dddaa*", 0)}
        found = automaton.find(word)
        assert (found in near) if near else found is None, word
        assert found is None or found[1] == min(edits for _, edits in near)


def test_learned_terms_misspellings_and_quotation(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("aeiourstln", k=rng.randrange(2, 9))) for _ in range(400)]
    rows = []
    for i in range(400):  # made-up texts; the marked words stand for insults
        words = rng.choices(vocabulary, k=80)
        toxic = i % 8 == 0
        for _ in range(4 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["blorgface", "zwickhead", "vompf" + rng.choice(vocabulary)]))
        rows.append((i, " ".join(words), int(toxic), "x"))
    rows += [(None, None, None, None), (1, "", 0, ""), rows[0]]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    model = toxicity.learn(df)
    assert {"blorgface", "zwickhead"} <= set(model.terms) and any(t.endswith("*") and "vompf".startswith(t[:4]) for t in model.terms)

    def rated(text: str) -> bool:
        return model.score(model.strength(model.found(text))) >= 0.3

    assert rated("you blorgface and zwickhead") and rated("you blorgfce, zwickhaed, zwickheed blorgfaace") and not rated("a plain text") and not rated("")
    assert not rated('he wrote "blorgface" on the wall')
    out = toxicity.score(df, model)
    assert out.columns == ["doc_id", "text", "toxic", "score", "terms"]
    assert all((r.score >= 0.3) == bool(r.toxic) for r in out.collect()) and out.count() == len(rows)
    assert toxicity.learn(df.limit(0)).terms == []


def test_counts_of_many_words_leave_a_task_in_parts(monkeypatch):
    monkeypatch.setattr(toxicity, "COUNTED_KEYS", 50)
    frame = pd.DataFrame({"text": [f"common word{i} again{i}" for i in range(40)], "toxic": [i % 2 for i in range(40)]})
    parts = list(toxicity._count(iter([frame, frame])))
    assert len(parts) > 5 and max(map(len, parts)) < 50 + 20
    sums = pd.concat(parts).groupby("key").sum()
    assert tuple(sums.loc["common$"]) == (40, 40) and tuple(sums.loc["word3$"]) == (2, 0) and tuple(sums.loc["word"]) == (40, 40)

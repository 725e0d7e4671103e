"""Quality counts against plain Python, and the verdict on made-up junk."""

from __future__ import annotations

import random
import re
from collections import Counter

from lapidary.llm import quality


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "a a a a a", "x\n\n x\nx\n", "\xa0 \x1c é|<#", "w " * 3000]
    texts += [" ".join(rng.choices(["a", "b", "c", "\n", "#d", "\t"], k=rng.randrange(60))) for _ in range(200)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    rows = quality.text_statistics(df).orderBy("id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows] == [counted(t) for t in texts]


def test_outliers_go_and_ordinary_texts_stay(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(500)]
    prose = [" ".join(rng.choices(vocabulary, k=rng.randrange(80, 400))) + "." for _ in range(400)]
    junk = [" ".join(w + "%%%" for w in rng.choices(vocabulary, k=200)) for _ in range(80)]  # made up for the test
    rows = [(i, t, None if i % 3 else "en", "big" if i % 50 else f"small{i}") for i, t in enumerate([*prose, *junk, *junk[:2], None, "short"])]
    out = quality.assess(spark.createDataFrame(rows, "id long, text string, lang string, source string"))
    kept = {r.id for r in out.collect() if r.kept}
    assert out.count() == len(rows) and kept == set(range(len(prose)))
    assert quality.assess(out.limit(0).selectExpr("id", "'' text", "'' lang", "'' source")).count() == 0

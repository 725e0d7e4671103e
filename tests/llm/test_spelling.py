import random

import pytest

from lapidary.llm.spelling import variants

SCHEMA = "word string, text string, n long"


def edits(word: str, letters: str) -> set[str]:
    return (
        {word[:i] + word[i + 1 :] for i in range(len(word))}
        | {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
        | {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in letters}
    ) - {word}


def expected(counts: dict[str, int], letters: str) -> set[tuple]:
    """All words against all words one edit away."""
    near = {word: edits(word, letters) & counts.keys() for word in counts}
    best = {word: min(others, key=lambda o: (-counts[o], o)) for word, others in near.items() if others}
    forms = {word: form for word, form in best.items() if counts[form] >= 10 * counts[word]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.add((word, forms.get(word), root, n, len(near[word]), counts[forms[word]] if word in forms else None))
    return rows


@pytest.mark.parametrize("letters, seed", [("ab", 1), ("abcé", 2), ("aßz", 3)])
def test_equals_all_pairs(spark, letters, seed):
    """Few letters make words with the same pair of letters again and again."""
    dice = random.Random(seed)
    words = {"".join(dice.choices(letters, k=dice.randrange(7, 12))) for _ in range(300)}
    words |= {w for word in sorted(words)[:60] for w in dice.sample(sorted(edits(word, letters)), 3) if len(w) >= 7}
    words |= {letters[0] * 7, letters[0] * 8, letters[0] * 90, letters[0] * 91, letters[0] * 45 + letters[1] + letters[0] * 45}
    counts = {word: dice.choice([2, 3, 20, 250, 3000]) for word in sorted(words)}
    rows = [("x", f"{word}, " * n, 1) for word, n in counts.items()]
    assert {tuple(r) for r in variants(spark.createDataFrame(rows, SCHEMA)).collect()} == expected(counts, letters)


def test_words_and_letter_case(spark):
    rows = [("", "Lantern, LANTERN-lantern lanter", 0), ("", "Éclairage ÉCLAIRAGE éclairage", 0), ("", None, 0), ("", "", 0), ("", "short short once-only", 0)]
    found = {r["word"]: r["n"] for r in variants(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {"lantern": 3, "Éclairage": 2}


def test_empty_table_and_short_words(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert variants(empty).count() == 0
    with pytest.raises(ValueError):
        variants(empty, min_length=3)

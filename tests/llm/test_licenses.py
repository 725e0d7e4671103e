"""License notices with changed, missing and added words."""

from __future__ import annotations

from lapidary.llm import licenses


def found(text: str) -> list[tuple]:
    return [(m["license"], round(m["coverage"], 2), text[m["start"] : m["end"]]) for m in licenses.finder_of(tuple(licenses.NOTICES.items()), 0.8).find(text)]


def test_notices_and_their_spans():
    assert found("Intro.\nLicensed under CC BY-NC 4.0.\nMore") == [("CC-BY-NC-4.0", 1.0, "Licensed under CC BY-NC 4.0")]
    assert found("x released under the\n MIT license! licensed under the apache license, version 2.0") == [
        ("MIT", 1.0, "released under the\n MIT license"), ("Apache-2.0", 1.0, "licensed under the apache license, version 2.0")]
    assert found("") == [] and found("a b") == [] and found("under the license of the version") == []


def test_long_notice_with_edits():
    words = licenses.NOTICES["MIT-permission"].split()
    edited = [w for i, w in enumerate(words) if i % 17 != 5]
    edited.insert(20, "really")
    (name, coverage, span), = found("before the text " + " ".join(edited) + " after")
    assert name == "MIT-permission" and 0.9 < coverage < 1 and span.startswith("Permission") and span.endswith("conditions")


def test_every_notice_of_a_list():
    for n in (3, 2000):
        credits = "".join(f"Photo {i}. Licensed under CC BY 4.0.\n" for i in range(n))
        assert found(credits) == [("CC-BY-4.0", 1.0, "Licensed under CC BY 4.0")] * n
    assert found("Released under the MIT License.\n" * 50) == [("MIT", 1.0, "Released under the MIT License")] * 50


def test_headers_and_full_texts():
    header = "Foo is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version."
    assert [m[0] for m in found(header.format(""))] == ["GPL-3.0-or-later-header"]
    assert [m[0] for m in found(header.format("Affero "))] == ["AGPL-3.0-or-later-header"]
    for name, text in licenses.NOTICES.items():
        match = found(f"Some words before. {text} And some after.")
        assert [m[:2] for m in match] == [(name, 1.0)], name


def test_alignment_equals_the_longest_common_subsequence():
    import random

    rng = random.Random(4)
    for _ in range(300):
        a, b = (rng.choices("abcd", k=rng.randrange(1, 9)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert licenses.align(a, b, -99, 99)[0] == table[-1][-1]


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "Released under the MIT License.", None), (2, "Released under the MIT License.", None)], "doc_id long, text string, licenses string")
    out = licenses.find_licenses(df)
    assert out.columns == ["doc_id", "licenses"] and sorted((r.doc_id, len(r.licenses)) for r in out.collect()) == [(1, 0), (2, 1), (2, 1)]
    assert licenses.find_licenses(df.limit(0)).count() == 0

"""License notices in texts: winnowed fingerprints find candidates, banded alignment confirms them.

Templates and texts are cut into words. Of every window of consecutive word-triple hashes the
smallest is a fingerprint, so a passage of some length shared with a template always shares one. An
inverted index from fingerprints to template positions gives each text its candidate templates and
the diagonals on which they match; words are then aligned only near these diagonals.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator, Mapping
from functools import lru_cache
from importlib import resources

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapidary.llm.batches import slices

#: Common license notices by SPDX identifier; callers may pass their own.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MIT-permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:"
    ),
    "BSD-redistribution": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    ),
    "BSD-3-Clause-endorsement": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission."
    ),
    "Apache-2.0-header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "MPL-2.0-header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
        "You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "EPL-2.0-header": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at "
        "https://www.eclipse.org/legal/epl-2.0/"
    ),
    "CC0-1.0-header": (
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the "
        "public domain worldwide. This software is distributed without any warranty."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies."
    ),
    "0BSD": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
        "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."
    ),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages "
        "arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to alter it and redistribute it freely, subject to the following restrictions:"
    ),
    "BSL-1.0": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation "
        "covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare "
        "derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:"
    ),
    # the start of the full text, which is close to that of the GPL but for its preamble and section 13
    "AGPL-3.0-text": (
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, Inc. Everyone is permitted to copy "
        "and distribute verbatim copies of this license document, but changing it is not allowed. Preamble The GNU Affero General Public License is a "
        "free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the community in the case of "
        "network server software."
    ),
}
#: Headers of the GNU licenses: name, first version that it allows, and what is licensed.
for _id, _name, _version, _work in [
    ("GPL-2.0", "General Public License", "2", "program"), ("GPL-3.0", "General Public License", "3", "program"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "library"), ("LGPL-3.0", "Lesser General Public License", "3", "library"),
    ("AGPL-3.0", "Affero General Public License", "3", "program"),
]:
    _start = f"This {_work} is free software: you can redistribute it and/or modify it under the terms of the GNU {_name}"
    NOTICES[f"{_id}-or-later-header"] = f"{_start} as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version."
    NOTICES[f"{_id}-only-header"] = f"{_start} version {_version} as published by the Free Software Foundation."
#: Creative Commons: the usual sentence, and the start of the full text, which names the license.
for _id, _name in [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    NOTICES.setdefault(f"CC-{_id}-4.0", f"Licensed under CC {_id} 4.0.")
    NOTICES[f"CC-{_id}-4.0-header"] = f"This work is licensed under a Creative Commons {_name} 4.0 International License."
    NOTICES[f"CC-{_id}-4.0-text"] = (
        f"Creative Commons {_name} 4.0 International Public License By exercising the Licensed Rights (defined below), You accept and agree to be bound by "
        f"the terms and conditions of this Creative Commons {_name} 4.0 International Public License (\"Public License\")."
    )
#: Full texts, without the advice on use that follows the terms.
for _file in sorted(resources.files("lapidary.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
    NOTICES[f"{_file.name.removesuffix('.txt')}-text"] = _file.read_text(encoding="utf-8").partition("END OF TERMS AND CONDITIONS")[0]

#: Words in a hashed run, hashes in a window (runs of 4 shared words share a fingerprint), and words by which an alignment may drift.
RUN, WINDOW, BAND = 3, 2, 8
WORD = re.compile(r"\w+(?:[.-]\w+)*")


def fingerprints(words: list[str]) -> set[tuple[int, int]]:
    """Winnowed fingerprints: hash and position of the last smallest hash of each window."""
    hashes = [xxhash.xxh3_64_intdigest(" ".join(words[i : i + RUN])) for i in range(len(words) - RUN + 1)]
    out = set()
    for i in range(max(1, len(hashes) - WINDOW + 1) if hashes else 0):
        value, back = min((h, -k) for k, h in enumerate(hashes[i : i + WINDOW], i))
        out.add((value, -back))
    return out


def align(words: list[str], template: list[str], low: int, high: int) -> tuple[int, int, int]:
    """Most template words matched in order, with first and last matched text word.

    Only cells whose diagonal (text position less template position) lies between ``low`` and ``high``
    are filled. Among equal matches, the shortest span wins.
    """
    best = (0, 0, -1)
    rows: dict[int, tuple[int, int, int]] = {}  # by text position: matches, -span start not before, end
    for j, wanted in enumerate(template):
        new: dict[int, tuple[int, int, int]] = {}
        for i in range(max(0, low + j), min(len(words), high + j + 1)):
            options = [x for x in (rows.get(i), new.get(i - 1)) if x]
            if words[i] == wanted:
                count, first, _ = rows.get(i - 1, (0, i, 0))
                options.append((count + 1, first if count else i, i))
            if options:
                new[i] = max(options, key=lambda x: (x[0], x[1] - x[2]))
                best = max(best, new[i], key=lambda x: (x[0], x[1] - x[2]))
        rows = new
    return best


def bands(diagonals: list[int], length: int) -> Iterator[tuple[int, int]]:
    """Lowest and highest diagonal of each band to align for a template of ``length`` words.

    Long templates share common phrases with any text, so there a diagonal needs hits for a twentieth of
    the words nearby. Bands are bounded: in a list of notices, each band has a few of them.
    """
    if len(diagonals) < length // 20:
        return
    if length >= 40:
        diagonals = [d for d in diagonals if bisect(diagonals, d + BAND) - bisect(diagonals, d - BAND - 1) >= length // 20]
    reach, group = BAND + length // 100, []
    for d in diagonals:
        if group and (d - group[-1] > reach or d - group[0] > 4 * reach):
            yield group[0] - BAND, group[-1] + BAND
            group = []
        group.append(d)
    if group:
        yield group[0] - BAND, group[-1] + BAND


def occurrences(words: list[str], template: list[str], low: int, high: int, least: float) -> Iterator[tuple[int, int, int]]:
    """Every match of ``least`` words in a band: the best one, then those in the words left and right of it."""
    parts = [(max(0, low), min(len(words), high + len(template)))]
    while parts:
        start, end = parts.pop()
        if end - start >= least:
            count, first, last = align(words[start:end], template, low - start, high - start)
            if count >= least:
                yield count, start + first, start + last
                parts += [(start, start + first), (start + last + 1, end)]


class NoticeFinder:
    """Finds the notices of a set of templates in a text."""

    def __init__(self, templates: Mapping[str, str], least: float):
        self.templates, self.least = {name: WORD.findall(text.lower()) for name, text in templates.items()}, least
        self.index: dict[int, list[tuple[str, int]]] = {}
        for name, words in self.templates.items():
            for value, at in fingerprints(words):
                self.index.setdefault(value, []).append((name, at))
        self.starts = {" ".join(words[at : at + 1]) for words in self.templates.values() for _, at in fingerprints(words)}

    def find(self, text: str) -> list[dict]:
        """Matches that cover at least ``least`` of a template; of overlapping ones the fullest, then the longest stays."""
        places = [(m.start(), m.end()) for m in WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in places]
        diagonals: dict[str, list[int]] = {}
        for i in (i for i, word in enumerate(words[: len(words) - RUN + 1 if len(words) >= RUN else 0]) if word in self.starts):
            for name, at in self.index.get(xxhash.xxh3_64_intdigest(" ".join(words[i : i + RUN])), ()):
                diagonals.setdefault(name, []).append(i - at)
        found = []
        for name, hits in diagonals.items():
            template = self.templates[name]
            for low, high in bands(sorted(hits), len(template)):
                for count, first, last in occurrences(words, template, low, high, self.least * len(template)):
                    found.append({"license": name, "coverage": count / len(template), "start": places[first][0], "end": places[last][1], "_words": count})
        kept: list[dict] = []  # by start
        for match in sorted(found, key=lambda m: (-m["coverage"], -m.pop("_words"), m["start"], m["license"])):
            at = bisect(kept, match["start"], key=lambda m: m["start"])
            if (not at or kept[at - 1]["end"] <= match["start"]) and (at == len(kept) or match["end"] <= kept[at]["start"]):
                kept.insert(at, match)
        return kept


@lru_cache(maxsize=4)
def finder_of(templates: tuple[tuple[str, str], ...], least: float) -> NoticeFinder:
    """One finder for all tasks of a worker."""
    return NoticeFinder(dict(templates), least)


def find_licenses(df: DataFrame, templates: Mapping[str, str] = NOTICES, least: float = 0.8, text: str = "text") -> DataFrame:
    """``df`` without ``text``, with ``licenses``: template, coverage, start and end of each notice in the whole text.

    Positions are code points, the end exclusive. Null and empty texts have no notices; repeated rows stay.
    """
    match = T.StructType().add("license", "string").add("coverage", "double").add("start", "long").add("end", "long")
    kept = [i for i, c in enumerate(df.columns) if c not in {text, "licenses"}]
    read, names = df.columns.index(text), [*(df.columns[i] for i in kept), "licenses"]
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))
    notices = tuple(templates.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = finder_of(notices, least)
        for batch in batches:
            texts = batch.column(read).to_pylist()
            for start, end in slices(texts):
                part = batch.slice(start, end - start)
                found = pa.array([finder.find(t or "") for t in texts[start:end]], kind)
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), found], names=names)

    return df.mapInArrow(run, T.StructType([*(df.schema[i] for i in kept), T.StructField("licenses", T.ArrayType(match))]))


def document_licenses(spark, tables_dir: str) -> DataFrame:
    """One row for each license notice in a document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return find_licenses(docs).select("doc_id", F.inline("licenses"))

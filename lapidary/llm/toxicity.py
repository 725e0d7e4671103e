"""Toxicity scores from a learned lexicon, misspellings and quotation included.

Words and word stems that mark toxic documents are learned from labelled rows and kept in a trie.
The Levenshtein automaton of one edit, intersected with the trie, reads each word once and finds
exact and misspelled terms alike; its states are built when first needed. A term counts less where
the words around it quote or report it. A logistic curve turns the sum over distinct terms into a
score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapidary.llm.batches import text_slices
from lapidary.llm.grams import gram_hashes
from lapidary.session import ensure_checkpoint_dir

#: Labelled rows to learn from at most (the first by hash), and toxic ones that must hold a term.
TRAINING_ROWS, LEAST_TOXIC = 8000, 5
#: Least share of toxic rows among those with a term, and shortest stem and misspelled term.
LEAST_PRECISION, SHORTEST_STEM, SHORTEST_MISSPELLED = 0.9, 4, 5
#: Weight of a quoted or reported term; characters of context on either side.
QUOTED, CONTEXT_CHARS = 0.25, 60
REPORTING = set(
    "said says called calls word words term terms quote quoted quotes wrote written means meaning "
    "sagte nannte wort wörter begriff zitat mot mots terme disait cité palabra palabras término dijo cita".split()
)
OPENING, CLOSING = "\"“«„", "\"”»“"
WORD = re.compile(r"\w+")
#: Harmless words that a worker remembers before it starts afresh.
CACHED_WORDS = 400_000
#: Words and prefixes that a task counts before it passes them on.
COUNTED_KEYS = 250_000


class TermAutomaton:
    """Finds the lexicon term within one edit of a word. A term that ends in ``*`` is a stem and needs its exact letters."""

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.word_at: dict[int, str] = {}
        self.stem_at: dict[int, str] = {}
        for term in terms:
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            (self.stem_at if term.endswith("*") else self.word_at)[node] = term
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """Number of the state for trie nodes with the edits spent, letters left out of a word included."""
        full = places | {(child, 1) for node, edits in places if not edits for child in self.children[node].values()}
        key = frozenset((node, edits) for node, edits in full if not edits or (node, 0) not in full)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.steps.append({})
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        places = set()
        for node, edits in self.members[state]:
            if letter in self.children[node]:
                places.add((self.children[node][letter], edits))
            if not edits:
                places.add((node, 1))
                places.update((child, 1) for child in self.children[node].values())
        self.steps[state][letter] = following = self._state(places)
        return following

    def find(self, word: str) -> tuple[str, int] | None:
        """Term and edits (0 or 1) of a word, the exact one first."""
        state, stem = self.start, None
        for letter in word:
            following = self.steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            places = self.members[state]
            if not places:
                break
            if self.stem_at and not stem:
                stem = next((self.stem_at[node] for node, edits in places if not edits and node in self.stem_at), None)
        ends = sorted((edits, self.word_at[node]) for node, edits in self.members[state] if node in self.word_at)
        ends = [(edits, term) for edits, term in ends if not edits or len(term) >= SHORTEST_MISSPELLED]
        if ends and (not ends[0][0] or not stem):
            return ends[0][1], ends[0][0]
        return (stem, 0) if stem else None


@dataclass
class ToxicityModel:
    """Terms, words near a term that are known to be harmless, trust in misspelled terms, and the logistic curve."""

    terms: list[str]
    harmless: set[str] = field(default_factory=set)
    misspelled_weight: float = 0.5
    slope: float = 4.0
    intercept: float = -3.0

    def __post_init__(self):
        self.automaton = TermAutomaton(self.terms)
        self.seen: set[str] = set()
        self.hits: dict[str, list[tuple[str, str, int]]] = {}

    def __reduce__(self):  # a task gets the model without what other tasks have cached
        return ToxicityModel, (self.terms, self.harmless, self.misspelled_weight, self.slope, self.intercept)

    def found(self, text: str) -> dict[str, tuple[int, float, str]]:
        """Terms in a text: edits, weight of the most abusive context, and the word as written."""
        lowered = text.lower()
        chunks = set(lowered.split())
        if len(self.seen) > CACHED_WORDS:
            self.seen.clear()
        for chunk in chunks - self.seen:
            hits = [(*hit, word) for word in WORD.findall(chunk) if word not in self.harmless and (hit := self.automaton.find(word))]
            if hits:
                self.hits[chunk] = hits
            self.seen.add(chunk)
        if len(self.hits) > CACHED_WORDS:
            self.hits = {chunk: self.hits[chunk] for chunk in chunks & self.hits.keys()}
        out: dict[str, tuple[int, float, str]] = {}
        for term, edits, word in sorted({hit for chunk in chunks & self.hits.keys() for hit in self.hits[chunk]}, key=lambda hit: (hit[1], hit)):
            if term not in out:
                weights = (context_weight(lowered, m.start(), m.end()) for m in re.finditer(rf"\b{re.escape(word)}\b", lowered))
                out[term] = edits, next((w for w in weights if w == 1.0), QUOTED), word
        return out

    def strength(self, found: dict[str, tuple[int, float, str]]) -> float:
        return sum(weight * (self.misspelled_weight if edits else 1.0) for edits, weight, _ in found.values())

    def score(self, strength: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.intercept + self.slope * math.log1p(strength)))))


def context_weight(text: str, start: int, end: int) -> float:
    """``QUOTED`` if the span lies in quotation marks or next to a reporting word, else 1."""
    left, right = text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS]
    opened = max(left.rfind(mark) for mark in OPENING)
    quoted = opened >= 0 and left.count('"') % 2 == (left[opened] == '"') and any(mark in right for mark in CLOSING)
    return QUOTED if quoted or REPORTING & {*WORD.findall(left)[-3:], *WORD.findall(right)[:3]} else 1.0


def _choose(counts: dict[str, tuple[int, int]]) -> list[str]:
    """Terms from the toxic and clean rows of words (``word$``) and prefixes: each the longest that keeps its rows."""

    def tells(key: str) -> bool:
        toxic, clean = counts.get(key, (0, 0))
        return toxic >= LEAST_TOXIC and toxic >= LEAST_PRECISION * (toxic + clean)

    longer: dict[str, list[str]] = {}
    for key in counts:
        longer.setdefault(key[:-1], []).append(key)
    terms = []
    for key in sorted(counts):
        if tells(key) and not (len(key) > SHORTEST_STEM and tells(key[:-1])):
            while following := [k for k in longer.get(key, ()) if counts[k][0] >= 0.9 * counts[key][0] and tells(k)]:
                key = following[0]
            terms.append(key[:-1] if key.endswith("$") else key + "*")
    return terms


def _without_copies(rows: DataFrame) -> DataFrame:
    """Few rows of each group of near copies, whose shared words would pass for telling ones.

    Copies mostly agree in the smallest hash of their word triples; of rows that do, one stays, for
    several hash functions in turn.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    keys = [f"_least{k}" for k in range(6)]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [gram_hashes(text.encode(), 3) for text in frame["text"]]
            for k, key in enumerate(keys):
                frame[key] = [int((x * np.uint64(2 * k * 0x9E3779B97F4A7C15 % 2**64 + 1)).min() >> np.uint64(1)) if len(x) else -1 for x in sets]
            yield frame.astype({"text": object})

    rows = rows.mapInPandas(run, "text string, toxic int, " + ", ".join(f"{key} long" for key in keys))
    for key in keys:
        rows = rows.dropDuplicates([key])
    return rows.select("text", "toxic").checkpoint()


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Toxic and clean rows of words (``word$``) and prefixes, in parts to be summed: a key may be in several."""

    def part() -> pd.DataFrame:
        keys = list(found[0].keys() | found[1].keys())
        return pd.DataFrame({"key": pd.Series(keys, dtype=object), "toxic": [found[1][k] for k in keys], "clean": [found[0][k] for k in keys]})

    found = Counter(), Counter()
    for frame in frames:
        for text, toxic in zip(frame["text"], frame["toxic"]):
            words = set(WORD.findall(text.lower()))
            found[int(toxic > 0)].update({w[:n] for w in words for n in range(SHORTEST_STEM, min(len(w), 12) + 1)} | {w + "$" for w in words if len(w) >= SHORTEST_STEM})
            if len(found[0]) + len(found[1]) > COUNTED_KEYS:
                yield part()
                found = Counter(), Counter()
    yield part()


def learn(labelled: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Model of at most ``TRAINING_ROWS`` labelled rows; the driver receives counts and one number per row, no text."""
    rows = _without_copies(labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic")).where("text is not null and toxic is not null"))

    sums = rows.mapInPandas(_count, "key string, toxic long, clean long").groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    telling = sums.where((F.col("toxic") >= LEAST_TOXIC) & (F.col("toxic") >= LEAST_PRECISION * (F.col("toxic") + F.col("clean"))))
    draft = ToxicityModel(_choose({r["key"]: (r["toxic"], r["clean"]) for r in telling.collect()}))

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [draft.found(text) for text in frame["text"]]
            yield pd.DataFrame({
                "toxic": (frame["toxic"] > 0).astype(int),
                "exact": [sum(weight for edits, weight, _ in f.values() if not edits) for f in found],
                "misspelled": [[word for edits, _, word in f.values() if edits] for f in found],
            })

    seen = rows.mapInPandas(describe, "toxic int, exact double, misspelled array<string>").toPandas()
    half = np.arange(len(seen)) % 2 == 0  # one half tells harmless words, the other how far to trust the rest
    harmless = {word for words in seen["misspelled"][half & (seen["toxic"] == 0)] for word in words}
    left = seen["misspelled"].map(lambda words: len(set(words) - harmless))
    alone = ~half & (left > 0) & (seen["exact"] == 0)
    trust = (1 + int((alone & (seen["toxic"] == 1)).sum())) / (2 + int(alone.sum()))
    harmless |= {word for words in seen["misspelled"][seen["toxic"] == 0] for word in words}
    x = np.log1p(seen["exact"].to_numpy(float) + trust * left.to_numpy(float))
    slope, intercept = _logistic(x, seen["toxic"].to_numpy(float))
    return ToxicityModel(draft.terms, harmless, trust, slope, intercept)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a slightly damped logistic regression, by Newton steps."""
    design, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - 0.1 * weights
        weights = weights + np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), slope)
    return float(weights[0]), float(weights[1])


def score(df: DataFrame, model: ToxicityModel, text: str = "text", with_text: bool = True) -> DataFrame:
    """``df`` with ``score`` (0 to 1) and ``terms``, the terms found; null texts score like empty ones."""
    added = T.StructType().add("score", "double").add("terms", T.ArrayType(T.StringType()))
    kept = [i for i, c in enumerate(df.columns) if c not in added.names and (with_text or c != text)]
    names, read = [*(df.columns[i] for i in kept), *added.names], df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, read):
                found = [model.found(t) for t in texts]
                scores = pa.array([model.score(model.strength(f)) for f in found], pa.float64())
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), scores, pa.array(map(list, found), pa.list_(pa.string()))], names=names)

    return df.mapInArrow(run, T.StructType([*(df.schema[i] for i in kept), *added]))


def held_out() -> F.Column:
    """Rows that no model learns from: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def learn_from_labels(spark, docs: DataFrame, tables_dir: str) -> ToxicityModel:
    """Model from the labelled rows of ``docs`` that aren't held out."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("doc_id is not null and toxic is not null").where(~held_out())
    chosen = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    return learn(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def score_documents(spark, tables_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was kept from the model."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    scored = score(docs, learn_from_labels(spark, docs, tables_dir), with_text=False)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "terms")

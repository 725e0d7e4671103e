"""Secrets in texts: plain patterns, and a conditional random field for those without a known form.

The field tags tokens as the begin or inside of a secret or as outside. It weighs a token's shape,
its neighbours and how much its file looks like code, and learns from windows of the corpus that the
patterns label. Most tokens are outside whatever surrounds them; they cut a text into short runs,
and only those runs need Viterbi decoding, which leaves the best tags of the whole text unchanged.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapidary.llm.batches import column_slices

#: Kinds of pattern in the order of ties: the pattern, the group whose length counts, and the least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
TAGGED = "tagged"
KINDS = [*PATTERNS, TAGGED]
#: One of these stands in every text that the pattern can match.
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Documents sampled for training on average, windows of tokens taken from them at most, and tokens on either side of their middle.
TRAINING_DOCS, TRAINING_WINDOWS, REACH = 20_000, 3000, 8
#: Shortest tagged secret, and by how much the tags of a run must beat all-outside.
SHORTEST_SECRET, LEAST_GAIN = 12, 1.0
TOKEN = re.compile(r"[A-Za-z0-9+/_-]+|[^\sA-Za-z0-9+/_-]+")
OUTSIDE, BEGIN, INSIDE = range(3)
CACHED_WORDS = 400_000


def pattern_spans(text: str) -> list[tuple[int, int, str, int]]:
    """Start, end, kind, and start of the secret itself for every pattern match, by start and kind."""
    found, lowered = [], text.lower()
    for kind, (pattern, group, least) in PATTERNS.items():
        if kind == "assign" and not any(word in lowered for word in KEYWORDS):
            continue
        found += [(m.start(), m.end(), kind, m.start(group)) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def shape(token: str) -> list[str]:
    """Features of a token by itself."""
    n = len(token)
    digits, upper, lower = (sum(map(test, token)) for test in (str.isdigit, str.isupper, str.islower))
    switches = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:]))
    kinds = "".join(c for c, k in zip("dulo", (digits, upper, lower, n - digits - upper - lower)) if k)
    size = f"{min(n // 4, 8)}"
    return ["bias", f"kinds={kinds}", f"size={size}", f"size={size},{kinds}", f"switches={min(switches, 6)}", f"digits={4 * digits // n}", f"distinct={min(len(set(token)), 16) // 3}"]


def neighbours(tokens: list[str], i: int, code: int) -> list[str]:
    """Features of a token's surroundings: the nearest word and the sign before it, the token after, the file."""
    before = tokens[i - 1] if i else ""
    word = next((t.lower() for t in reversed(tokens[max(0, i - 3) : i]) if t[0].isalnum()), "")
    sign = before[:2] if before and not before[0].isalnum() else ""
    after = tokens[i + 1][:1] if i + 1 < len(tokens) and not tokens[i + 1][0].isalnum() else ""
    return [f"word={word}", f"sign={sign}", f"after={after}", f"code={code}"]


def code_level(text: str) -> int:
    """How much a file looks like code or configuration, from 0 to 3."""
    signs = sum(map(text.count, "=;{}"))
    return min(3, int(math.log2(1 + 200 * signs / (1 + len(text)))))


class SecretTagger:
    """A linear-chain conditional random field over three tags, given its feature weights and transitions."""

    def __init__(self, weights: dict[str, tuple[float, float, float]], moves: np.ndarray):
        self.weights, self.moves = weights, moves
        # the most that transitions can speak for a secret at one token
        self.swing = max(moves[a, s] + moves[s, b] - moves[a, OUTSIDE] - moves[OUTSIDE, b] for a in range(3) for b in range(3) for s in (BEGIN, INSIDE))
        self.forget()

    def __reduce__(self):  # a task gets the weights without what other tasks have cached
        return SecretTagger, (self.weights, self.moves)

    def forget(self) -> None:
        """Empties the table of known tokens; its first entry stands for no token."""
        self.codes: dict[str, int] = {}
        self.shapes: dict[tuple[str, ...], np.ndarray] = {}
        self.table = np.zeros((1024, 4, 3))  # by token: what it says of itself, and as the word, sign or token next to another
        self.is_word = np.zeros(1024, dtype=bool)
        self._add("")

    def _sum(self, features: Iterable[str]) -> np.ndarray:
        return np.sum([self.weights.get(f, (0.0, 0.0, 0.0)) for f in features], axis=0)

    def _add(self, token: str) -> None:
        code = self.codes[token] = len(self.codes)
        if code == len(self.table):
            self.table, self.is_word = np.concatenate([self.table, np.zeros_like(self.table)]), np.concatenate([self.is_word, np.zeros_like(self.is_word)])
        if token:
            own = tuple(shape(token))
            if own not in self.shapes:
                self.shapes[own] = self._sum(own)
            self.table[code, 0] = self.shapes[own]
        self.is_word[code] = token[:1].isalnum()
        for k, feature in enumerate((f"word={token.lower() if self.is_word[code] else ''}", f"sign={'' if self.is_word[code] else token[:2]}", f"after={'' if self.is_word[code] else token[:1]}"), 1):
            self.table[code, k] = self.weights.get(feature, (0.0, 0.0, 0.0))

    def spans(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """Start and end of the secrets in each text."""
        if len(self.codes) > CACHED_WORDS:
            self.forget()
        split = [TOKEN.findall(text) for text in texts]
        for token in set().union(*split).difference(self.codes):
            self._add(token)
        out = []
        for text, tokens in zip(texts, split):
            codes = np.zeros(len(tokens) + 4, dtype=np.int64)  # three empty places before, one after
            codes[3:-1] = np.fromiter(map(self.codes.__getitem__, tokens), np.int64, len(tokens))
            near, word = codes[2:-2], codes[:-4]
            for k in (1, 2):
                word = np.where(self.is_word[codes[k : k - 4]], codes[k : k - 4], word)
            word = np.where(self.is_word[word], word, 0)
            scores = self.table[codes[3:-1], 0] + self.table[word, 1] + self.table[near, 2] + self.table[codes[4:], 3] + self._sum([f"code={code_level(text)}"])
            unsure = np.flatnonzero(scores[:, OUTSIDE] - scores[:, BEGIN:].max(axis=1) <= self.swing)
            runs = np.split(unsure, np.flatnonzero(np.diff(unsure) > 1) + 1) if len(unsure) else []
            tagged = [(int(run[0]) + a, int(run[0]) + b) for run in runs for a, b in self.secrets_in(scores[run])]
            places = [(m.start(), m.end()) for m in TOKEN.finditer(text)] if tagged else []
            out.append([(places[a][0], places[b][1]) for a, b in tagged if places[b][1] - places[a][0] >= SHORTEST_SECRET])
        return out

    def secrets_in(self, scores: np.ndarray) -> Iterator[tuple[int, int]]:
        """First and last token of each secret in a run."""
        start = None
        for k, tag in enumerate([*self.decode(scores), OUTSIDE]):
            if start is not None and tag != INSIDE:
                yield start, k - 1
                start = None
            if tag != OUTSIDE and start is None:
                start = k

    def decode(self, scores: np.ndarray) -> list[int]:
        """Best tags of a run between two tokens outside (Viterbi), all outside unless they gain enough."""
        best, back = self.moves[OUTSIDE] + scores[0], []
        for row in scores[1:]:
            options = best[:, None] + self.moves
            back.append(options.argmax(axis=0))
            best = options.max(axis=0) + row
        best = best + self.moves[:, OUTSIDE]
        if best.max() < scores[:, OUTSIDE].sum() + (len(scores) + 1) * self.moves[OUTSIDE, OUTSIDE] + LEAST_GAIN:
            return [OUTSIDE] * len(scores)
        tags = [int(best.argmax())]
        for choice in reversed(back):
            tags.append(int(choice[tags[-1]]))
        return tags[::-1]


def windows(text: str, rng: np.random.Generator) -> Iterator[tuple[list[list[str]], list[int]]]:
    """Training windows of a text, as features and tags: around pattern matches, around odd tokens, and anywhere."""
    places = [(m.start(), m.end()) for m in TOKEN.finditer(text)]
    tokens, tags, code = [text[a:b] for a, b in places], np.zeros(len(places), dtype=int), code_level(text)
    starts = np.array([a for a, _ in places])
    secrets = []
    for _, end, _, start in pattern_spans(text):
        first, last = max(0, np.searchsorted(starts, start, "right") - 1), np.searchsorted(starts, end)
        tags[first:last], tags[first] = INSIDE, BEGIN
        secrets.append(first)
    odd = [i for i, t in enumerate(tokens) if len(t) >= SHORTEST_SECRET or any(map(str.isdigit, t))]
    middles = [*secrets[:3], *(rng.choice(odd, min(2, len(odd)), replace=False) if odd else []), *(rng.integers(len(tokens), size=1) if tokens else [])]
    for middle in map(int, middles):
        span = range(max(0, middle - REACH), min(len(tokens), middle + REACH))
        yield [shape(tokens[i]) + neighbours(tokens, i, code) for i in span], tags[span.start : span.stop].tolist()


def fit(examples: list[tuple[list[list[str]], list[int]]], rounds: int = 120, damping: float = 0.02) -> SecretTagger:
    """Maximum-likelihood weights of the field over windows; features seen once are left out."""
    counts: dict[str, int] = {}
    for rows, _ in examples:
        for features in rows:
            for f in features:
                counts[f] = counts.get(f, 0) + 1
    names = {f: k for k, f in enumerate((f for f, n in counts.items() if n > 1), 1)}
    width, size = 2 * REACH, len(names) + 1
    n, per_token = len(examples), len(examples[0][0][0]) if examples else 0
    index, tags, live = np.zeros((n, width, per_token), int), np.zeros((n, width), int), np.zeros((n, width), bool)
    for e, (rows, y) in enumerate(examples):
        index[e, : len(rows)] = [[names.get(f, 0) for f in features] for features in rows]
        tags[e, : len(rows)], live[e, : len(rows)] = y, True
    weights, moves = np.zeros((size, 3)), np.array([[0, 0, -4.0], [0, -1, 0], [0, -1, 0]])
    told = np.eye(3)[tags] * live[..., None]
    pairs = np.einsum("nia,nib->ab", told[:, :-1], told[:, 1:])
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in (weights, moves)]
    for step in range(1, rounds + 1 if n else 1):
        scores = weights[index].sum(axis=2) * live[..., None]
        forward, backward = np.zeros((n, width, 3)), np.zeros((n, width, 3))
        forward[:, 0] = scores[:, 0]
        for i in range(1, width):
            new = np.logaddexp.reduce(forward[:, i - 1, :, None] + moves, axis=1) + scores[:, i]
            forward[:, i] = np.where(live[:, i, None], new, forward[:, i - 1])
        for i in range(width - 2, -1, -1):
            new = np.logaddexp.reduce(moves + (scores[:, i + 1] + backward[:, i + 1])[:, None, :], axis=2)
            backward[:, i] = np.where(live[:, i + 1, None], new, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        chance = np.exp(forward + backward - total[:, None, None]) * live[..., None]
        both = np.exp(forward[:, :-1, :, None] + moves + (scores[:, 1:] + backward[:, 1:])[:, :, None, :] - total[:, None, None, None]) * live[:, 1:, None, None]
        error = told - chance
        slopes = [np.stack([np.bincount(index.ravel(), np.repeat(error[..., k].ravel(), per_token), size) for k in range(3)], axis=1) - damping * weights, pairs - both.sum(axis=(0, 1)) - damping * moves]
        for parameter, slope, (mean, square) in zip((weights, moves), slopes, state):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            parameter += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights[0] = 0
    return SecretTagger({f: tuple(weights[k].tolist()) for f, k in names.items()}, moves)


def learn(df: DataFrame, text: str = "text") -> SecretTagger:
    """Tagger from windows of about ``TRAINING_DOCS`` texts, which the patterns label."""
    share = min(1.0, TRAINING_DOCS / max(1, df.count()))
    some = df.select(F.col(text).alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).where("text <> ''")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(x, y) for t in frame["text"] for x, y in windows(t, np.random.default_rng(len(t)))]
            yield pd.DataFrame({"features": [["\t".join(f) for f in x] for x, _ in rows], "tags": [y for _, y in rows]})

    found = some.mapInPandas(run, "features array<string>, tags array<int>")
    key = F.xxhash64("features")
    held = F.exists("tags", lambda t: t > 0)
    # most windows hold no secret; a tenth of those is plenty, and spares the driver what each task would send
    parts = [found.where(where).orderBy(key).limit(TRAINING_WINDOWS // 2).collect() for where in (held, ~held & (key % 10 == 0))]
    return fit([([f.split("\t") for f in r["features"]], r["tags"]) for part in parts for r in part])


def find(df: DataFrame, tagger: SecretTagger, text: str = "text", mask: str | None = None) -> DataFrame:
    """``df`` with ``secrets``: kind, start and end (code points, end exclusive) of all secrets of each whole text.

    Pattern matches come first; the tagger adds secrets that touch none of them. With ``mask``, ``text``
    stays, its secrets replaced by the mask; without, it is dropped. A null text has no secrets.
    """
    span = T.StructType().add("kind", "string").add("start", "long").add("end", "long")
    kept = [i for i, c in enumerate(df.columns) if c != "secrets" and (mask is not None or c != text)]
    read, names = df.columns.index(text), [*(df.columns[i] for i in kept), "secrets"]

    def spans(value: str, tagged: list[tuple[int, int]]) -> list[dict]:
        found = [(start, end, kind) for start, end, kind, _ in pattern_spans(value)]
        found += [(a, b, TAGGED) for a, b in tagged if not any(a < end and start < b for start, end, _ in found)]
        return [{"kind": kind, "start": a, "end": b} for a, b, kind in sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))]

    def masked(value: str | None, found: list[dict]) -> str | None:
        pieces, at = [], 0
        for s in found:
            if s["start"] >= at:
                pieces += [value[at : s["start"]], mask]
            at = max(at, s["end"])
        return "".join([*pieces, value[at:]]) if found else value

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in column_slices(batch.column(read)):
                part = batch.slice(start, end - start)
                texts = part.column(read).to_pylist()
                whole = [t or "" for t in texts]
                found = [*map(spans, whole, tagger.spans(whole))]
                columns = [pa.array(map(masked, texts, found), pa.string()) if i == read else part.column(i) for i in kept]
                kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found, kinds)], names=names)

    return df.mapInArrow(run, T.StructType([*(df.schema[i] for i in kept), T.StructField("secrets", T.ArrayType(span))]))


def scan_documents(spark, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find(docs, learn(docs))

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != TAGGED)
    return found.select("doc_id", *map(number, PATTERNS), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))

"""Fuzzy string scores (0-100) over prepared text, vectorized per Arrow batch.

Definitions, all on text already lower-cased with non-alphanumerics as single spaces:

* ``ratio(x, y)``   = round_half_up(200 * LCS(x, y) / (len x + len y)); 0 when both are empty;
* ``partial``       = best ratio of the shorter text against each equal-length window of the longer;
* ``token_sort``    = ratio of the space-joined sorted tokens;
* ``token_set``     = with I the sorted shared tokens, s2 = I + tokens only in x, s3 = I + tokens
  only in y: max(ratio(I, s2), ratio(I, s3), ratio(s2, s3)).

LCS uses the bit-vector recurrence of Allison and Dix (one big-integer step per
character), so partial scores stay linear in the number of windows.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters of a name whose places fit one machine word; longer names are scored one by one.
WORD_BITS = 64


def prepare(col: Column) -> Column:
    """Lower case, every non letter/digit to a space, single spaces, trimmed."""
    return F.trim(F.regexp_replace(F.lower(col), r"[^\p{L}\p{Nd}]+", " "))


def _masks(a: str) -> dict[str, int]:
    """Places of each character of ``a`` as bits."""
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    return masks


def _lcs(masks: dict[str, int], length: int, b: str) -> int:
    full = (1 << length) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        if u:
            v = ((v + u) | (v - u)) & full
    return length - v.bit_count()


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence (bit-parallel)."""
    return _lcs(_masks(a), len(a), b) if a and b else 0


def _round_ratio(common: int, total: int) -> int:
    if total == 0:
        return 0
    return (400 * common + total) // (2 * total)


def ratio(a: str, b: str) -> int:
    return _round_ratio(lcs_length(a, b), len(a) + len(b))


def partial_ratio(a: str, b: str, least: int = 0) -> int:
    """Best ratio of the shorter text against equal windows of the longer; 0 if it is below ``least``."""
    short, long_ = (a, b) if len(a) <= len(b) else (b, a)
    if not short:
        return 0
    n, masks = len(short), _masks(short)
    need = max(0, -((2 * n - 4 * n * least) // 400))  # characters in common that make a ratio of ``least``
    if need and _lcs(masks, n, long_) < need:
        return 0
    best, start = max(0, need - 1), 0
    while start <= len(long_) - n and best < n:
        common = _lcs(masks, n, long_[start:start + n])
        best = max(best, common)
        start += best - common + 1  # a step to the right adds one character in common at most
    return _round_ratio(best, 2 * n) if best >= need else 0


def token_sort_ratio(a: str, b: str) -> int:
    return ratio(" ".join(sorted(a.split())), " ".join(sorted(b.split())))


def token_set_ratio(a: str, b: str) -> int:
    return _token_set(set(a.split()), set(b.split()))


def _token_set(ta: set[str], tb: set[str]) -> int:
    shared, x, y = (" ".join(sorted(tokens)) for tokens in (ta & tb, ta - tb, tb - ta))
    if not shared:
        return ratio(x, y)
    if not x or not y:
        return 100
    i, s2, s3 = len(shared), len(shared) + 1 + len(x), len(shared) + 1 + len(y)
    # texts that begin alike have that beginning in common, and what their ends have
    return max(_round_ratio(i, i + min(s2, s3)), _round_ratio(i + 1 + lcs_length(x, y), s2 + s3))


class Names:
    """Prepared names with numbers of their own, to find the most similar ones without scoring all of them.

    Two texts have no longer common subsequence than they have characters in common. That bounds both
    scores from above, for all names at once; exact scores are taken in the order of these bounds, until no
    other name can be among the best. ``partial`` is scored for many names at a time.
    """

    def __init__(self, names: list[str], numbers: list[int]):
        order = sorted(range(len(names)), key=numbers.__getitem__)
        self.names, self.numbers = [names[i] for i in order], [numbers[i] for i in order]
        self.tokens = [set(name.split()) for name in self.names]
        self.chars = np.stack([_char_counts(name) for name in self.names], axis=1)
        self.length = np.array([len(name) for name in self.names])
        self.distinct = np.array([_token_length(tokens) for tokens in self.tokens])
        self.alphabet = {ch: i for i, ch in enumerate(sorted(set("".join(names))), 1)}
        self.codes = np.zeros((len(names), max(WORD_BITS, int(self.length.max(initial=0)))), np.int64)
        for i, name in enumerate(self.names):
            self.codes[i, : len(name)] = [self.alphabet[ch] for ch in name]
        having: dict[str, list[int]] = {}
        for i, tokens in enumerate(self.tokens):
            for token in tokens:
                having.setdefault(token, []).append(i)
        self.having = {token: np.array(places) for token, places in having.items()}

    def _bounds(self, name: str, tokens: set[str]) -> tuple[np.ndarray, np.ndarray]:
        """No ``token_set`` and no ``partial`` score of ``name`` is higher."""
        common = np.minimum(self.chars, _char_counts(name)[:, None]).sum(axis=0, dtype=np.int64)
        own, shared = _token_length(tokens), np.zeros(len(self.names), np.int64)
        for token in tokens:
            if token in self.having:
                shared[self.having[token]] += len(token) + 1
        shared = np.maximum(shared - 1, 0)
        least = np.minimum(own, self.distinct)  # shared tokens against the name with fewer others
        token_set = np.maximum(_round_ratios(shared, shared + least), _round_ratios(np.minimum(common, least), own + self.distinct))
        return token_set, self._partial_of(common, len(name), slice(None))

    def _partial_of(self, common: np.ndarray, length: int, places: np.ndarray | slice) -> np.ndarray:
        shorter = np.minimum(self.length[places], length)
        return _round_ratios(np.minimum(common, shorter), 2 * shorter)

    def _common(self, masks: np.ndarray, steps: int, places: np.ndarray, starts: np.ndarray | int = 0, window: np.ndarray | None = None) -> np.ndarray:
        """Longest common subsequences of a name, or of windows of it, with ``steps`` characters of other names."""
        at = places * self.codes.shape[1] + starts
        v = np.full(len(places), ~np.uint64(0))
        for step in range(steps):
            u = masks[self.codes.ravel()[at + step]]
            if window is not None:
                u &= window
            u &= v
            v = (v + u) | (v - u)
        return WORD_BITS - np.bitwise_count(v).astype(np.int64)

    def _partials(self, masks: np.ndarray, length: int, places: np.ndarray) -> np.ndarray:
        """``partial`` scores of the names at ``places``: all windows of all of them at once."""
        if not len(places):
            return np.zeros(0, np.int64)
        windows = np.abs(self.length[places] - length) + 1
        first = np.cumsum(windows) - windows
        shift, of = np.arange(windows.sum()) - np.repeat(first, windows), np.repeat(places, windows)
        inside = self.length[of] < length  # the other name is shorter: the windows are in this one
        bits = (np.uint64(1) << np.where(inside, self.length[of], 0).astype(np.uint64)) - np.uint64(1)
        window = np.where(inside, bits << np.where(inside, shift, 0).astype(np.uint64), ~np.uint64(0))
        common = self._common(masks, length, of, np.where(inside, 0, shift), window)
        return self._partial_of(np.maximum.reduceat(common, first), length, places)

    def _best_partials(self, name: str, bounds: np.ndarray, k: int, also: list[int]) -> tuple[list[int], dict[int, int]]:
        """Places of the ``k`` best by ``partial``, and the scores of these and of the places in ``also``."""
        if len(name) > WORD_BITS:
            top = self._top(bounds, k, lambda place, least: partial_ratio(name, self.names[place], least))
            return list(top), top | {place: partial_ratio(name, self.names[place]) for place in also if place not in top}
        masks = np.zeros(len(self.alphabet) + 1, np.uint64)
        for ch, mask in _masks(name).items():
            masks[self.alphabet.get(ch, 0)] = mask
        masks[0] = 0  # characters of no other name, and the ends of short ones
        places = np.union1d(_falling(bounds)[:k], np.array(also, np.int64))
        scores = self._partials(masks, len(name), places)
        near = np.setdiff1d(np.flatnonzero(bounds >= _floor(scores, k)), places, assume_unique=True)
        if len(near):  # the common subsequence with the whole other name is a closer bound
            common = self._common(masks, int(self.length[near].max()), near)
            closer = self._partial_of(common, len(name), near)
            order = _falling(closer)
            for part in (order[: 2 * k], order[2 * k :]):  # the first ones leave few of the others
                part = part[closer[part] >= _floor(scores, k)]
                places, scores = np.append(places, near[part]), np.append(scores, self._partials(masks, len(name), near[part]))
        top = np.lexsort((places, -scores))[:k]
        return places[top].tolist(), dict(zip(places.tolist(), scores.tolist()))

    def best(self, name: str, k: int) -> dict[int, tuple[int, int]]:
        """Place, ``token_set`` and ``partial`` of the ``k`` best names by either score; ties go to smaller numbers."""
        tokens = set(name.split())
        by_set, by_part = self._bounds(name, tokens)
        sets = self._top(by_set, k, lambda place, _: _token_set(tokens, self.tokens[place]))
        top, parts = self._best_partials(name, by_part, k, list(sets))
        return {place: (sets[place] if place in sets else _token_set(tokens, self.tokens[place]), parts[place]) for place in {*sets, *top}}

    @staticmethod
    def _top(bounds: np.ndarray, k: int, score: Callable[[int, int], int]) -> dict[int, int]:
        """Places and scores of the ``k`` best; ``score`` also gets the least score that still counts."""
        top: list[tuple[int, int]] = []  # a heap of (score, -place), the worst first
        for place in map(int, _falling(bounds)):
            if len(top) < k:
                heapq.heappush(top, (score(place, 0), -place))
            elif (int(bounds[place]), -place) < top[0]:
                break
            else:
                heapq.heappushpop(top, (score(place, top[0][0]), -place))
        return {-place: value for value, place in top}


def _floor(scores: np.ndarray, k: int) -> int:
    """The least score that can be among the ``k`` best."""
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def _falling(bounds: np.ndarray) -> np.ndarray:
    """Places from the highest bound to the lowest, equal ones in order."""
    return np.argsort((100 - bounds).astype(np.uint8), kind="stable")


def _char_counts(text: str) -> np.ndarray:
    """Characters by class; different ones in one class only loosen the bound."""
    return np.bincount(np.fromiter(map(ord, text), np.int64, len(text)) % 32, minlength=32).astype(np.uint16)


def _token_length(tokens: set[str]) -> int:
    """Length of the tokens, joined by spaces."""
    return len(" ".join(tokens))


def _round_ratios(common: np.ndarray, total: np.ndarray) -> np.ndarray:
    return (400 * common + total) // np.maximum(2 * total, 1)


SCORE_TYPE = T.StructType([
    T.StructField("ratio", T.IntegerType()),
    T.StructField("partial", T.IntegerType()),
    T.StructField("token_sort", T.IntegerType()),
    T.StructField("token_set", T.IntegerType()),
])


@F.pandas_udf(SCORE_TYPE)
def fuzzy_scores(a: pd.Series, b: pd.Series) -> pd.DataFrame:
    """All four scores for prepared text pairs; a null side gives null scores."""
    rows = []
    for x, y in zip(a, b):
        if x is None or y is None or (isinstance(x, float) or isinstance(y, float)):
            rows.append((None, None, None, None))
        else:
            rows.append((ratio(x, y), partial_ratio(x, y), token_sort_ratio(x, y), token_set_ratio(x, y)))
    return pd.DataFrame(rows, columns=["ratio", "partial", "token_sort", "token_set"]).astype("Int32")


@F.pandas_udf(T.IntegerType())
def fuzzy_ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    """``ratio`` alone of prepared text pairs; a null side gives null."""
    return pd.Series([ratio(x, y) if isinstance(x, str) and isinstance(y, str) else None for x, y in zip(a, b)], dtype="Int32")


def similar_names(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """For rows ``(block, names, others, numbers)``: of every name the ``k`` best others by ``token_set`` and by ``partial``."""
    for batch in batches:
        for block, names, others, numbers in zip(*(column for column in batch.columns)):
            known, rows = Names(others.as_py(), numbers.as_py()), []
            for name in names.as_py():
                rows += [(name, known.names[place], *scores) for place, scores in known.best(name, k).items()]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), (pa.string(), pa.string(), pa.int32(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([pa.array([block.as_py()] * len(rows), pa.string()), *columns], names=["block", "a_name", "b_name", "token_set", "partial"])

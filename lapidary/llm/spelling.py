"""Groups spelling variants: frequent words and the rarer words that differ from them by one letter.

Two words one edit apart share a pair of neighbouring letters (a bigram) that the edit leaves alone.
Bigrams are ordered from rare to frequent. Of the rarest three of a word, two that don't overlap are its
pivots: an edit can touch one of them at most. So one pivot of one word also lies among the first bigrams
of the other, at a position that differs by the change in length at most. The index joins pivots to those first
bigrams. Its keys also hold the letters around the bigram but for a short gap, where the edit lies:
words that merely share a bigram never meet. Every pair found is verified by its edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapidary.llm.batches import slices
from lapidary.llm.joins import stored
from lapidary.session import ensure_checkpoint_dir

#: Maximal runs of these letters are words. All are Latin-1, so bigrams number fewer than 8,200 (A-Z are lower-cased).
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 500_000
#: Letters in a gap, and gaps on each side of a bigram at most (gaps of very long words are longer).
GAP, GAPS = 3, 8


def lower_ascii(word: str) -> str:
    return word.encode("latin-1").lower().decode("latin-1")  # of bytes: lowers A-Z alone


def word_counts(df: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of at least so many letters and occurrences."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            kept = [word for word in found if len(word) >= min_length]
            return pa.RecordBatch.from_arrays(
                [pa.array(map(lower_ascii, kept), pa.string()), pa.array([found[word] for word in kept], pa.int64())], names=["word", "n"]
            )

        for batch in batches:
            texts = [text for text in batch.column(0).to_pylist() if text]
            for start, end in slices(texts):
                for text in texts[start:end]:
                    found.update(LETTERS.findall(text))
                if len(found) > COUNTED_WORDS:
                    yield rows()
                    found.clear()
        yield rows()

    words = df.select(text).mapInArrow(counted, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def bigram_ranks(words: DataFrame) -> dict[str, int]:
    """Place of every bigram from rare to frequent. The alphabet bounds their number, whatever the words."""
    places = F.explode(F.sequence(F.lit(1), F.length("word") - 1))
    counts = words.select("word", places.alias("at")).groupBy(F.substr("word", F.col("at"), F.lit(2)).alias("bigram")).count()
    return {row["bigram"]: rank for rank, row in enumerate(counts.orderBy("count", "bigram").collect())}


def first_bigrams(word: str, ranks: dict[str, int]) -> tuple[int, list[int], list[int]]:
    """Rank of the third-rarest bigram, positions of the first bigrams, and of the two pivots among the rarest three.

    Where a bigram occurs again and again, an edit moves an occurrence by two places in their order at
    most; so the first five occurrences of the third-rarest one are enough.
    """
    ordered = sorted((ranks[word[i : i + 2]], i) for i in range(len(word) - 1))
    last = ordered[2][0]
    less = sum(rank < last for rank, _ in ordered[:2])
    first = [i for rank, i in ordered[: less + 5] if rank <= last]
    # least sum of ranks of two that don't overlap: by position, each with the best of those that end before it
    best: tuple[int, int, int] | None = None
    rarest = sorted((i, rank) for rank, i in ordered[:3])
    for k, (i, rank) in enumerate(rarest):
        for before, other in rarest[:k]:
            if before + 2 <= i and (best is None or rank + other < best[0]):
                best = rank + other, before, i
    return last, first, [best[1], best[2]]


def _gaps(length: int) -> Iterator[tuple[int, int]]:
    step = max(GAP, -(-length // GAPS))
    yield from ((i, min(i + step, length)) for i in range(0, length, step)) if length else [(0, 0)]


def index_keys(word: str, at: int, grows: int = 0) -> Iterator[int]:
    """Keys of a word's bigram at ``at``: everything but one gap, as a partner with ``grows`` more letters would have it."""
    after = at + 2
    for start, end in _gaps(len(word) - after + grows):
        if end - grows >= start:
            yield xxhash.xxh3_64_intdigest(f"{at} {end - start} {word[: after + start]} {word[after + end - grows :]}") - (1 << 63)
    if at + grows >= 0:
        for start, end in _gaps(at + grows):
            if end - grows >= start:
                yield xxhash.xxh3_64_intdigest(f"{at - len(word)} {end - start} {word[:start]} {word[end - grows :]}") - (1 << 63)


def near_words(words: DataFrame) -> DataFrame:
    """Every pair ``a, b`` of different words one edit apart, once, with their counts ``n_a`` and ``n_b``.

    ``words`` holds each ``word`` once, with ``n``; words have four letters or more.
    """
    ranks = bigram_ranks(words)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, ranked, pivots = [], [], [], []
            for row, word in enumerate(batch.column(0).to_pylist()):
                last, first, pivot = first_bigrams(word, ranks)
                own = {key for at in first for key in index_keys(word, at)}
                for_partners = {key for at in pivot for grows in (-1, 0, 1) for key in index_keys(word, at, grows)}
                keys += [*own, *for_partners]
                pivots += [False] * len(own) + [True] * len(for_partners)
                rows += [row] * (len(own) + len(for_partners))
                ranked += [last] * (len(own) + len(for_partners))
            of = pa.array(rows, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(pivots, pa.bool_()), pa.array(ranked, pa.int32()), batch.column(0).take(of), batch.column(1).take(of)],
                names=["key", "pivot", "last", "word", "n"],
            )

    keys = stored(words.select("word", "n").mapInArrow(index, "key long, pivot boolean, last int, word string, n long"))
    a = keys.where("pivot").select("key", F.col("last").alias("last_a"), F.col("word").alias("a"), F.col("n").alias("n_a"))
    b = keys.where("not pivot").select("key", F.col("last").alias("last_b"), F.col("word").alias("b"), F.col("n").alias("n_b"))
    # the pivots of the word whose third bigram is rarer lie among the first bigrams of the other
    ordered = F.struct("last_a", "a") < F.struct("last_b", "b")
    pairs = a.join(b, "key").where(ordered & (F.levenshtein("a", "b", 1) == 1))
    return pairs.select("a", "b", "n_a", "n_b").distinct()


def variants(df: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every word of the texts.

    Words are runs of Latin letters, A-Z lower-cased, with at least ``min_length`` letters (four or more)
    and ``min_count`` occurrences ``n``. ``n_near`` counts the other words one letter apart: one put in, left out
    or replaced. ``form`` is the most frequent of them (of equally frequent ones the first in code-point order) if it
    occurs ``ratio`` times as often as the word, else null; ``root`` follows forms to the last one. Null
    and empty texts hold no words; repeated rows count each time.
    """
    if min_length < 4 or ratio < 2:
        raise ValueError("words need four letters or more, and forms must be more frequent than their variants")
    ensure_checkpoint_dir(df.sparkSession)
    words = stored(word_counts(df, text, min_length, min_count))
    pairs = stored(near_words(words))
    ends = [("a", "b", "n_b"), ("b", "a", "n_a")]
    one, other = (pairs.select(F.col(x).alias("word"), F.struct((-F.col(n)).alias("less"), F.col(y).alias("other")).alias("near")) for x, y, n in ends)
    best = one.union(other).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    known = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.other")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")
    )
    known = stored(known)
    roots = last_forms(known.where("form is not null").select("word", "form"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the end of its chain of forms. Chains have no cycles; every round doubles the steps taken."""
    roots = forms.withColumnRenamed("form", "root").checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        new = roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")).checkpoint()
        roots = new.select("word", "root")
        if not new.where("_moved").limit(1).count():
            return roots

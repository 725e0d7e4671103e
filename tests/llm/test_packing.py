"""Packing: whole token streams, gapless sequences, few of them."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from lapidary.llm import packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no folder of tokenizers")


def gapless(rows, capacity: int) -> bool:
    """Pieces of a sequence follow each other from 0 and stay within the capacity."""
    by_sequence: dict[int, list[tuple[int, int]]] = {}
    for sequence, offset, length in rows:
        by_sequence.setdefault(sequence, []).append((offset, length))
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            if offset != end:
                return False
            end += length
        if end > capacity:
            return False
    return True


def test_place_fills_sequences():
    rng = np.random.default_rng(3)
    lengths = np.minimum(rng.lognormal(5, 1, 5000).astype(int) + 1, 1000)
    sequence, offset = packing.place(lengths, 1000)
    assert gapless(zip(sequence.tolist(), offset.tolist(), lengths.tolist()), 1000)
    assert sequence.max() + 1 <= -(-lengths.sum() // 1000) * 1.01 + 1


def test_each_piece_goes_where_the_sum_of_squares_is_smallest():
    lengths, capacity = np.array([7, 7, 6, 5, 4, 3, 3, 2, 1, 1]), 10
    sequence, offset = packing.place(lengths, capacity)
    gaps: dict[int, int] = {}

    def squares(g: dict[int, int]) -> int:
        counts = [sum(v == gap for v in g.values()) for gap in range(1, capacity)]
        return sum(c * c for c in counts)

    for i, size in enumerate(lengths.tolist()):  # already longest first
        choices = {s: squares({**gaps, s: gap - size}) for s, gap in gaps.items() if gap >= size}
        choices[len(gaps)] = squares({**gaps, len(gaps): capacity - size})
        gaps[int(sequence[i])] = gaps.get(int(sequence[i]), capacity) - size
        assert squares(gaps) == min(choices.values())


@needs_tokenizer
def test_words_encode_like_whole_texts():
    rng = random.Random(5)
    alphabet = list("abcXYZ'.,!? \n\t019\x01\xa0") + ["é", "é", "İ", "Σ", "日", " ", "😀"]
    texts = ["", " ", "It's <|endoftext|> here", *("".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(300))]
    tokenizer = packing.WordTokenizer(TOKENIZER)
    whole = [tokenizer.model.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode(texts)] == whole


@needs_tokenizer
def test_pieces_hold_the_whole_document_and_survive_odd_rows(spark):
    rows = [(1, "word " * 25, "a"), (2, None, "b"), (3, "", None), (3, "", None), (None, "x y z", "c")]
    df = spark.createDataFrame(rows, "doc_id long, text string, length string")
    pieces = packing.token_pieces(df, TOKENIZER, capacity=10)
    assert pieces.columns == ["doc_id", "piece", "start", "length", "ids"]
    first = sorted((r for r in pieces.collect() if r.doc_id == 1), key=lambda r: r.piece)
    assert [(r.piece, r.start, r.length) for r in first] == [(0, 0, 10), (1, 10, 10), (2, 20, 6)]
    packed = packing.plan(pieces, capacity=10).collect()
    assert len(packed) == 7 and gapless(((r.sequence_id, r.offset, r.length) for r in packed), 10)
    assert sum(r.length for r in packed) == 26 + 1 + 1 + 1 + 4
    assert packing.plan(packing.token_pieces(df.limit(0), TOKENIZER)).count() == 0

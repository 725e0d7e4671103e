"""Byte-level BPE against the tiktoken library and as an exact round trip."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken

from lapidary.llm import bytepairs

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR names no folder of rank files")


def odd_texts() -> list[str]:
    rng = random.Random(7)
    alphabet = [chr(c) for r in (range(32, 127), range(160, 400), range(0x4E00, 0x4E40), range(0x1F600, 0x1F620)) for c in r] + list(" \n\t'")
    made = ["".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(200)]
    return ["", " ", "\n\n  x", "a" * 4000, "ab" * 999 + "a", "don't  stop", "<|endoftext|>", "é" * 65, *made, made[0]]


def test_ids_equal_those_of_tiktoken_and_decode_to_the_same_bytes():
    codec = bytepairs.BytePairCodec(RANKS)
    public = tiktoken.Encoding("public", pat_str=bytepairs.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    texts = odd_texts()
    for text, ids in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == public.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_frames_keep_rows_and_columns(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (2, "", "y"), (None, "Hello world", None)], "doc_id long, text string, ids string")
    out = bytepairs.decode(bytepairs.encode(df, RANKS), RANKS)
    assert out.columns == ["doc_id", "text", "ids", "decoded"]
    rows = sorted(((r.doc_id or 0, bytes(r.decoded).decode()) for r in out.collect()))
    assert rows == [(0, "Hello world"), (1, ""), (2, ""), (2, "")]
    assert bytepairs.encode(df.limit(0), RANKS).count() == 0


def test_digests_equal_those_of_tiktoken(spark):
    ranks = bytepairs.BytePairCodec(RANKS).ranks
    public = tiktoken.Encoding("public", pat_str=bytepairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*odd_texts(), None]
    df = spark.createDataFrame(list(enumerate(texts)), "n_tokens long, text string").selectExpr("n_tokens AS id", "text", "'x' AS ids_sha256")
    found = {r.id: r for r in bytepairs.digests(df, RANKS).collect()}
    for i, text in enumerate(texts):
        ids = np.array(public.encode_ordinary(text or ""), "<u4").tobytes()
        assert found[i][1:] == (len(ids) // 4, sha256(ids).hexdigest(), sha256((text or "").encode()).hexdigest())

"""Context limits against sums over every document."""

from __future__ import annotations

from collections import Counter

import pytest

from lapidary.llm import lengths


def test_every_limit_equals_a_direct_sum(spark):
    docs = [0, 0, 1, 5, 5, 1023, 1024, 1025, 5000, 5000, 70_000]
    df = spark.createDataFrame(list(Counter(docs).items()), "length long, n_docs long")
    rows = lengths.context_limits(df).collect()
    assert sorted(r.length for r in rows) == sorted(set(docs))
    for r in rows:
        assert r.n_docs == docs.count(r.length) and r.n_tokens == r.length * r.n_docs
        assert r.docs_over == sum(d > r.length for d in docs)
        assert r.tokens_kept == sum(min(d, r.length) for d in docs) and r.tokens_total == sum(docs)
        assert r.quantile == pytest.approx(sum(d <= r.length for d in docs) / len(docs))
    assert lengths.context_limits(df.limit(0)).count() == 0

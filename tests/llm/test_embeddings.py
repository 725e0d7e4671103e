"""The range join against the cosine of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from lapidary.llm import embeddings


def brute_force(rows) -> list[tuple]:
    def usable(v, label) -> bool:
        return label is not None and bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)

    unit = [np.array(v, float) / np.linalg.norm(v) if usable(v, label) else None for _, v, label, _ in rows]
    links = [
        [j for j, y in enumerate(unit) if j != i and x is not None and y is not None and rows[i][2] == rows[j][2] and len(x) == len(y) and x @ y >= 0.93]
        for i, x in enumerate(unit)
    ]
    out = []
    for i, (vec_id, *_) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        component = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        out.append((vec_id, len(links[i]), component, vec_id is None or vec_id == component))
    return sorted(out, key=str)


@pytest.mark.parametrize("cell, block", [(4096, 4096), (20, 7)])
def test_links_equal_those_of_all_pairs(spark, cell, block):
    rng = np.random.default_rng(5)
    rows = []
    for centre in rng.normal(size=(40, 8)):
        for _ in range(rng.integers(1, 9)):
            v = (centre + rng.normal(size=8) * rng.choice([0, 0.1, 0.25])).astype(np.float32) * rng.choice([1, 2])
            rows.append((int(1000 - len(rows)), v.tolist(), int(rng.choice([1, 1, 1, 2])), "x"))
    rows += [(1, None, 1, ""), (2, [], 1, ""), (3, [0.0] * 8, 1, ""), (4, [1.0] * 8, None, ""), (5, [1.0, None] + [0.0] * 6, 1, ""),
             (6, [float("nan")] * 8, 1, ""), (7, [float("inf")] * 8, 1, ""), (None, rows[0][1], rows[0][2], ""), (8, [1.0] * 3, 1, ""), rows[3], rows[3]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, node string")
    out = embeddings.linked_vectors(df, cell_vectors=cell, block_vectors=block)
    assert sorted(map(tuple, out.collect()), key=str) == brute_force(rows)


def test_empty_table(spark):
    assert embeddings.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0

"""Near-duplicate embeddings: an exact range join in metric space.

Vectors of unit length lie within a distance that follows from the least cosine. Pivots divide
each label's vectors into cells, every vector at home in the cell of its nearest pivot. By the
triangle inequality, a vector that is nearer to its own pivot than to another by more than twice
the range has no match in that other cell; it visits only the cells where this doesn't hold.
Cells are then joined independently, large ones block by block, home vectors against all. A block
returns how often its vectors are linked and one link per vector to its group, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapidary.llm.components import components
from lapidary.session import ensure_checkpoint_dir

#: Vectors meant for one cell, most pivots over all labels (they go to every task), and vectors on either side of a block.
CELL_VECTORS, MOST_PIVOTS, BLOCK_VECTORS = 4096, 1024, 4096
#: Far above the rounding of distances in double precision.
SLACK = 1e-9


def _units(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that no square over- or underflows
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(nodes: DataFrame, reach: float, cell_vectors: int) -> DataFrame:
    """Nodes with each ``cell`` they visit and whether they are at ``home`` there."""
    large = nodes.groupBy("label", "width").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > cell_vectors)
    total = large.agg(F.sum("n")).first()[0] or 0
    some = nodes.join(large, ["label", "width"]).orderBy(F.xxhash64("node"), "node").limit(min(MOST_PIVOTS, -(-total // cell_vectors)))
    pivots = {key: _units(rows["vector"]) for key, rows in some.select("label", "width", "vector").toPandas().groupby(["label", "width"])} if total else {}

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for key, rows in frame.groupby(["label", "width"]):
                points = pivots.get(key)
                if points is None:
                    yield rows.assign(cell=0, home=True)
                    continue
                away = np.sqrt(np.maximum(0, 2 - 2 * _units(rows["vector"]) @ points.T))
                row, cell = np.nonzero(away - away.min(axis=1, keepdims=True) <= 2 * reach + SLACK)
                yield rows.iloc[row].assign(cell=cell, home=away.argmin(axis=1)[row] == cell)

    kinds = dict(nodes.dtypes)
    return nodes.mapInPandas(run, ", ".join(f"{c} {kinds[c]}" for c in nodes.columns) + ", cell int, home boolean")


def join_block(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of a block: how many rows each left vector is linked to, and a common ``root`` for linked vectors."""
    left, right = rows[rows["left"]], rows[rows["right"]]
    a, b = left["node"].to_numpy(), right["node"].to_numpy()
    if not len(a) or not len(b):
        return pd.DataFrame({"node": a[:0], "root": a[:0], "n_links": a[:0]})
    linked = (_units(left["vector"]) @ _units(right["vector"]).T >= least) & (a[:, None] != b)
    i, j = np.nonzero(linked)
    counts = np.bincount(i, weights=right["n"].to_numpy()[j], minlength=len(a)).astype(np.int64)
    x, y = a[i], b[j]
    names, ends = np.unique(np.concatenate([x, y]), return_inverse=True)
    x, y, label = ends[: len(x)], ends[len(x) :], np.arange(len(names))
    while True:  # smallest label over the links, until none moves
        new = label.copy()
        np.minimum.at(new, x, label[y])
        np.minimum.at(new, y, label[x])
        new = new[new]
        if (new == label).all():
            break
        label = new
    of_left = pd.DataFrame({"node": a, "root": a, "n_links": counts})
    return pd.concat([of_left[counts > 0], pd.DataFrame({"node": names, "root": names[label], "n_links": 0})])


def linked_vectors(
    df: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.93,
    cell_vectors: int = CELL_VECTORS, block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Vectors of equal label and length link when their cosine, in double precision, is at least ``least``.
    Vectors that are null, empty or zero or hold null or non-finite components, and vectors with a null
    label, link with nothing. ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable by links, and ``kept`` marks the rows whose own id that is. Rows with a null id
    take part, but name no component.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.select(F.col(id_col).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.col("label").isNotNull() & finite)
    # copies are one node; its number is fixed by the checkpoint
    nodes = usable.groupBy("label", "vector").agg(F.min("id").alias("smallest"), F.count(F.lit(1)).alias("n"))
    nodes = nodes.withColumns({"node": F.monotonically_increasing_id(), "width": F.size("vector")}).checkpoint()

    visits = _cells(nodes.drop("smallest"), float(np.sqrt(2 - 2 * least)), cell_vectors)
    cell = ["label", "width", "cell"]
    sizes = visits.groupBy(cell).agg((F.floor(F.count(F.lit(1)) / block_vectors) + 1).alias("parts"))
    dealt = visits.join(sizes, cell).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    # a home vector goes left into the blocks of its own row of parts; every vector goes right into those of its column
    places = F.transform(every, lambda k: F.struct(F.col("part").alias("i"), k.alias("j"), F.lit(True).alias("left"), (k == F.col("part")).alias("right")))
    across = F.transform(every, lambda k: F.struct(k.alias("i"), F.col("part").alias("j"), F.lit(False).alias("left"), F.lit(True).alias("right")))
    across = F.filter(across, lambda p: ~F.col("home") | (p["i"] != F.col("part")))
    blocks = dealt.select(*cell, "node", "n", "vector", F.inline(F.concat(F.when(F.col("home"), places).otherwise(F.filter(places, lambda p: F.lit(False))), across)))
    found = blocks.groupBy(*cell, "i", "j").applyInPandas(lambda rows: join_block(rows, least), "node long, root long, n_links long").checkpoint()

    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    groups = components(found.where("node <> root"), "node", "root")
    of_node = nodes.join(counts, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = of_node.groupBy("component").agg(F.min("smallest").alias("component_id"))
    of_node = of_node.join(smallest, "component").select(
        "label", "vector", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links")
    )
    out = rows.join(of_node, ["label", "vector"], "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                      F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def near_duplicate_vectors(spark, tables_dir: str) -> DataFrame:
    """Embeddings of equal label whose cosine is 0.93 or more, as counts of links and groups."""
    return linked_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

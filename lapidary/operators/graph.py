"""Connected components of records linked by shared attribute values.

Records sharing a value of any link attribute belong together, transitively.
Instead of emitting all pairs inside a group (quadratic for a hot value), each
round gives every record the minimum label of each group it belongs to, with a
partially aggregated group-by per attribute. Rounds repeat until no label moves;
lineage is cut with reliable checkpoints in the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapidary.session import ensure_checkpoint_dir


def components_by_shared_values(df: DataFrame, node: str, link_cols: Sequence[str], checkpoint_every: int = 2) -> DataFrame:
    """``node``, ``component`` (smallest node id in the component) and ``component_size``.

    Null link values link nothing. Each round takes the minimum label per shared
    value (two shuffles per attribute on the group keys only), then jumps each
    label to its own label's label, so a chain of linked groups collapses in a
    logarithmic number of rounds.
    """
    ensure_checkpoint_dir(df.sparkSession)
    base = df.select(node, *link_cols)
    labels = base.select(node, F.col(node).alias("label"))
    rounds = 0
    while True:
        rounds += 1
        cur = base.join(labels, node)
        proposals = [labels.select(node, "label")]
        for col in link_cols:
            g = cur.filter(F.col(col).isNotNull()).groupBy(col).agg(F.min("label").alias("label"))
            proposals.append(base.filter(F.col(col).isNotNull()).join(g, col).select(node, "label"))
        union = proposals[0]
        for p in proposals[1:]:
            union = union.unionByName(p)
        new = union.groupBy(node).agg(F.min("label").alias("label"))
        # pointer jumping: a node also takes its label's label, so long chains shrink by half each round
        hop = new.select(F.col(node).alias("label"), F.col("label").alias("_hop"))
        new = new.join(hop, "label", "left").select(node, F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label"))
        if rounds % checkpoint_every == 0:
            new = new.checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "_old"), node).filter(F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(node, F.col("label").alias("component"), "component_size")

"""Connected components of a link table, whose size may follow the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapidary.llm.joins import compact
from lapidary.session import ensure_checkpoint_dir

#: Nodes whose labels are broadcast; those of more are joined by a shuffle.
BROADCAST_LABELS = 200_000


def components(links: DataFrame, a: str = "a", b: str = "b", most: int = BROADCAST_LABELS) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) of every node with a link; ``links`` is a materialised frame.

    Each round a node takes the smallest label among its neighbours, then that label's own label, so
    long chains shrink quickly. Labels are checkpointed in the shared folder every round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    count = links.count()
    nodes = 2 * count  # at most

    def sent(labels: DataFrame) -> DataFrame:
        return F.broadcast(labels) if nodes <= most else labels

    # both directions, and every node with itself
    ends = F.array(*(F.struct(F.col(x).alias("node"), F.col(y).alias("other")) for x, y in ((a, b), (b, a), (a, a), (b, b))))
    both = compact(links.where(F.col(a) != F.col(b)).select(F.inline(ends)).distinct(), 2 * nodes)
    labels = compact(both.groupBy("node").agg(F.min("other").alias("component")), nodes)
    while True:
        of_other = labels.select(F.col("node").alias("other"), "component")
        own = F.max(F.when(F.col("node") == F.col("other"), F.col("component")))
        near = both.join(sent(of_other), "other").groupBy("node").agg(F.min("component").alias("component"), own.alias("_old"))
        of_label = labels.select(F.col("node").alias("component"), F.col("component").alias("_next"))
        new = compact(near.join(sent(of_label), "component", "left").select("node", F.least("component", "_next").alias("component"), "_old"), nodes)
        labels = new.drop("_old")
        if new.where("component <> _old").isEmpty():
            return labels

"""Current account table kept up to date from a stream of change pulls.

The state is a log of segments. A micro-batch adds one segment with its own changes, so it costs
what the batch holds, not what the state holds. Per key a segment keeps the rows of the newest pull day and a
tombstone flag set by any delete ever seen; segments reduce to the same state in any order and number. So repeated,
late or replayed pulls give the batch answer, and nothing is dropped as late (no watermark). Now and then the newest
segments of similar size are merged into one. Either change shows in the table all at once or, if the job stops, not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.plans.accounts import ALL_COLUMNS, SHORT_COLUMNS, land_pulls
from lapidary.session import ensure_checkpoint_dir, work_dir
from lapidary.sources.segments import SegmentTable
from lapidary.sources.tables import read_table

KEY, DAY, OP, SEQ = "account_id", "load_date", "sys_change_operation", "ct_id"
#: Segments of similar size that are merged at least.
MERGED_SEGMENTS = 8


def reduce_state(rows: DataFrame) -> DataFrame:
    """Per key: rows of the newest day (one per change id), and whether a delete was ever seen."""
    per_key = rows.groupBy(KEY).agg(F.max(DAY).alias(DAY), F.max("_deleted_ever").alias("_deleted_ever"))
    newest = rows.drop("_deleted_ever").join(per_key, [KEY, DAY], "inner")
    return newest.dropDuplicates([SEQ, DAY])


def similar_segments(sizes: list[int]) -> int:
    """How many of the newest segments to merge: as long as the next one isn't over twice as large as they are together."""
    merged, total = 0, 0
    for size in reversed(sizes):
        if merged and size > 2 * total:
            break
        merged, total = merged + 1, total + size
    return merged if merged >= MERGED_SEGMENTS else 0


def merge_batch(spark: SparkSession, batch: DataFrame, state_path: str) -> None:
    """Add the changes of one micro-batch to the state, then merge small segments if there are many."""
    state = SegmentTable(spark, state_path)
    state.append(reduce_state(batch.select(*ALL_COLUMNS).withColumn("_deleted_ever", F.col(OP) == "D")))
    live = list(state.live().values())
    count = similar_segments([row.rows for row in live])
    if count:
        newest = [row.path for row in live[-count:]]
        state.append(reduce_state(spark.read.parquet(*newest)), remove=newest)


def current_from_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The current table: keys without any delete, with the rows of their newest day."""
    return reduce_state(SegmentTable(spark, state_path).read()).filter(~F.col("_deleted_ever")).drop("_deleted_ever")


def start_current_accounts_stream(spark: SparkSession, landing: str, state_path: str, checkpoint: str, schema, files_per_batch: int = 1, every: str | None = None):
    """Start the stream over landed pull files; returns the running query.

    By default the stream consumes what has landed and stops (``availableNow``);
    with ``every`` (for example ``"10 minutes"``) it keeps running on that interval.
    Restarting with the same ``checkpoint`` resumes where it stopped.
    """
    ensure_checkpoint_dir(spark)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    return (
        stream.writeStream.foreachBatch(lambda df, _batch_id: merge_batch(spark, df, state_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def run_stream_current_accounts(spark: SparkSession, d: str) -> DataFrame:
    """Land the pulls as files, consume them as a stream to the end, return the current table."""
    root = work_dir(spark, "stream_current_accounts")
    changes = read_table(spark, d, "account_changes").select(*ALL_COLUMNS)
    landing = f"{root}/landing"
    changes.repartition(DAY).write.mode("errorifexists").parquet(landing)
    q = start_current_accounts_stream(spark, landing, f"{root}/state", f"{root}/_checkpoint", changes.schema, files_per_batch=4)
    q.awaitTermination()
    return current_from_state(spark, f"{root}/state").select(*SHORT_COLUMNS)


__all__ = ["land_pulls", "merge_batch", "reduce_state", "start_current_accounts_stream", "current_from_state"]

"""Landed API documents loaded once each as they arrive, with validation and quarantine.

The file source with a checkpoint hands every landed file to exactly one
micro-batch, and a replayed batch gets the same files. Each batch writes into
its own ``batch_id`` partition with dynamic overwrite, so a replay replaces its
own output instead of adding a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.plans.responses import LOAD_COLUMNS, classify_bodies
from lapidary.session import ensure_checkpoint_dir, work_dir
from lapidary.sources.tables import read_table
from lapidary.sources.store import path_exists, write_partitioned


def load_batch(batch: DataFrame, batch_id: int, target: str, quarantine: str) -> None:
    c = classify_bodies(batch).withColumn("body_chars", F.length("body").cast("bigint")).withColumn("batch_id", F.lit(batch_id)).cache()
    for path, rows in ((target, c.filter(~F.col("is_corrupt"))), (quarantine, c.filter("is_corrupt"))):
        if rows.limit(1).count():
            write_partitioned(rows, path, ["batch_id", "landed_date"])
    c.unpersist()


def start_landed_responses_stream(spark: SparkSession, landing: str, target: str, quarantine: str, checkpoint: str, schema, files_per_batch: int = 1, every: str | None = None):
    """Start loading landed response files; ``availableNow`` by default, else every ``every``."""
    ensure_checkpoint_dir(spark)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    return (
        stream.writeStream.foreachBatch(lambda df, bid: load_batch(df, bid, target, quarantine))
        .option("checkpointLocation", checkpoint)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def loaded_result(spark: SparkSession, target: str, quarantine: str) -> DataFrame:
    parts = [spark.read.parquet(p) for p in (target, quarantine) if path_exists(spark, p)]
    if not parts:
        return spark.createDataFrame([], "response_id bigint, source string, page_number bigint, landed_date date, is_corrupt boolean, body_chars bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*LOAD_COLUMNS)


def run_stream_landed_responses(spark: SparkSession, d: str) -> DataFrame:
    """Land responses as files in arrival order, stream them to the end, return what was loaded."""
    root = work_dir(spark, "stream_landed_responses")
    responses = read_table(spark, d, "api_responses")
    landing = f"{root}/landing"
    responses.repartitionByRange(4, "landed_ts").sortWithinPartitions("landed_ts").write.mode("errorifexists").parquet(landing)
    q = start_landed_responses_stream(spark, landing, f"{root}/loaded", f"{root}/quarantine", f"{root}/_checkpoint", responses.schema, files_per_batch=2)
    q.awaitTermination()
    return loaded_result(spark, f"{root}/loaded", f"{root}/quarantine")

"""Intermediate tables, and joins with row lists whose size is known only at run time."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.session import work_dir

#: Rows of one or two numbers that may be sent to every executor.
BROADCAST_ROWS = 1_000_000
#: Single numbers that may be sent to every Python worker as a plain list.
LISTED_NUMBERS = 2_000_000
#: Rows of a few numbers that make a partition worth a task.
PARTITION_ROWS = 20_000


def if_small(frame: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """A materialised frame, marked for broadcast if it has few rows; a larger one is joined by a shuffle."""
    return F.broadcast(frame) if frame.count() <= most else frame


def few_numbers(frame: DataFrame, most: int = LISTED_NUMBERS) -> np.ndarray | None:
    """Sorted values of a materialised frame of one long column, for tasks to search in; None if there are too many.

    A list takes eight bytes a row on the driver, a broadcast join more than a hundred.
    """
    return np.unique(frame.toArrow().column(0).to_numpy()) if frame.count() <= most else None


def compact(frame: DataFrame, rows: int) -> DataFrame:
    """A checkpoint of a frame of about so many rows, in no more partitions than these need.

    Every later step reads it with as many tasks. A job of many small steps would otherwise spend most of its time on
    tasks without rows, and fill disks with what is logged about them.
    """
    return frame.coalesce(max(1, -(-rows // PARTITION_ROWS))).checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """The frame, written once to the shared folder and read back: columns compress better there than in a checkpoint."""
    path = work_dir(frame.sparkSession, "rows")
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def release_finished(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and checkpoints of finished steps.

    It does so when the objects behind them are garbage-collected. The driver's heap fills slowly in a
    job of many small steps, so that executors' disks would hold the files of all steps until the end.
    """
    spark.sparkContext._jvm.System.gc()

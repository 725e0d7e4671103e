"""Table storage on plain Parquet: versioned tables, day partitions and manifests.

Plain Parquet has no transactions, so an update writes a complete new version
and then appends one row to the table's commit log; readers follow the newest
logged version. A version being read is never overwritten.
"""

from __future__ import annotations

import contextlib
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def remove_own_path(spark: SparkSession, path: str, made_paths: set[str]) -> None:
    """Delete a folder this run wrote itself; any other path is refused."""
    if path not in made_paths:
        raise PermissionError(f"refusing to delete a path this run did not create: {path}")
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


LOG_SCHEMA = T.StructType(
    [T.StructField("version", T.LongType()), T.StructField("committed_at", T.TimestampType()), T.StructField("rows", T.LongType())]
)


class VersionedTable:
    """A table stored as numbered versions plus an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.made: set[str] = set()

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def version_path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def versions(self) -> list[int]:
        if not path_exists(self.spark, self.log_path):
            return []
        return sorted(r[0] for r in self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).select("version").collect())

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.current_version() if version is None else version
        return None if version is None else self.spark.read.parquet(self.version_path(version))

    def commit(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version, then switch readers to it."""
        version = (self.current_version() or 0) + 1
        while path_exists(self.spark, self.version_path(version)):
            version += 1  # a run that stopped before its log entry left this folder; no reader sees it
        path = self.version_path(version)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.made.add(path)
        rows = self.spark.read.parquet(path).count()
        entry = self.spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc), rows)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return version

    def drop_version(self, version: int) -> None:
        """Remove an older version that this object wrote itself."""
        remove_own_path(self.spark, self.version_path(version), self.made)


@contextlib.contextmanager
def _session_conf(spark: SparkSession, key: str, value: str):
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def write_partitioned(df: DataFrame, path: str, cols: list[str], append: bool = False) -> None:
    """Write ``df`` partitioned by ``cols``; replace only the partitions present (or append).

    Rows are rebalanced on the partition columns, so adaptive execution splits a
    partition value that holds a large share of the rows over several writer
    tasks; partition coalescing is off for the write, since it would put many small
    partitions into one writer task.
    """
    spark = df.sparkSession
    writer = df.hint("rebalance", *cols).write.partitionBy(*cols)
    with _session_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        if append:
            writer.mode("append").parquet(path)
        elif path_exists(spark, path):
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
        else:
            writer.mode("errorifexists").parquet(path)


def write_day_partitions(df: DataFrame, path: str, day_col: str) -> None:
    """Write rows by day; a rerun replaces only the days present in ``df``.

    Rows are rebalanced on the day column, so adaptive execution splits a day that
    holds a large share of the rows over several writer tasks. Partition coalescing
    is off for this write: it would merge many small days into one writer task.
    A first write goes straight to the new table; later writes use dynamic
    partition overwrite so that untouched days stay as they are.
    """
    write_partitioned(df, path, [day_col])


def write_manifest(spark: SparkSession, counts: DataFrame, path: str) -> DataFrame:
    """Append per-load row counts to a manifest table and return what was recorded."""
    counts.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def write_table(df: DataFrame, target: str, mode: str = "append") -> DataFrame:
    """Store a result by ``append``, ``replace`` or ``if_empty`` (only when the target has no rows)."""
    spark = df.sparkSession
    if mode == "if_empty":
        if path_exists(spark, target) and spark.read.parquet(target).limit(1).count() > 0:
            return spark.read.parquet(target)
        mode = "overwrite" if path_exists(spark, target) else "errorifexists"
    elif mode == "replace":
        mode = "overwrite"
    elif mode != "append":
        raise ValueError(f"unknown write mode {mode!r}")
    df.write.mode(mode).parquet(target)
    return spark.read.parquet(target)


def overwrite_day(spark: SparkSession, df: DataFrame, table: str, day_col: str, day) -> None:
    """Idempotent reload of one day of a catalog table partitioned by ``day_col``.

    A static partition overwrite replaces exactly that day, so an empty input
    still clears it and other days are untouched. ``table`` is a catalog table name.
    """
    view = f"_reload_{abs(hash((table, str(day))))}"
    df.filter(F.col(day_col) == F.lit(day)).drop(day_col).createOrReplaceTempView(view)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({day_col} = DATE '{day}') SELECT * FROM {view}")
    spark.catalog.dropTempView(view)

"""File sinks and sources: JSON parts with schema and manifest, table copies, listings."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapidary.sources.store import _fs_path, path_exists

#: Timestamp layouts that keep microseconds through a JSON round trip.
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TS_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder (driver-side listing of bounded metadata)."""
    fs, p = _fs_path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def write_json_parts(df: DataFrame, path: str, max_rows: int, table_name: str, gzip: bool = True) -> DataFrame:
    """Newline-delimited JSON parts of at most ``max_rows`` rows, a schema file and a manifest.

    Returns the manifest: table name, rows written (read back) and part count.
    """
    spark = df.sparkSession
    data = f"{path}/data"
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", max_rows).option("timestampFormat", TS_FORMAT).option(
        "timestampNTZFormat", TS_NTZ_FORMAT
    )
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.json(data)
    spark.createDataFrame([(df.schema.json(),)], "schema string").coalesce(1).write.mode("errorifexists").text(f"{path}/_schema")
    back = read_json_parts(spark, path).withColumn("_file", F.input_file_name())
    row_count, part_count = back.agg(F.count(F.lit(1)), F.count_distinct("_file")).first()
    manifest = spark.createDataFrame([(table_name, row_count, part_count)], "table_name string, row_count long, part_count long")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{path}/_manifest")
    return spark.read.parquet(f"{path}/_manifest")


def read_json_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON parts back with the schema file written beside them."""
    schema = T.StructType.fromJson(json.loads(spark.read.text(f"{path}/_schema").first()[0]))
    return (
        spark.read.schema(schema).option("timestampFormat", TS_FORMAT).option("timestampNTZFormat", TS_NTZ_FORMAT).json(f"{path}/data")
    )


def copy_table(spark: SparkSession, source: str, target: str) -> int:
    """Copy a Parquet table and return the row count read back from the copy."""
    spark.read.parquet(source).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).count()


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)

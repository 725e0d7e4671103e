"""Deliveries of several files that appear together or not at all.

A run writes every file into a folder of its own and reads it back to count it. Only when all counts are as
expected does one more file name that folder as the delivery of the day. Readers follow that name, so a run
that stops or fails halfway changes nothing for them, and a repeated run replaces the whole delivery.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.sources.store import path_exists

MANIFEST = "file string, expected long, delivered long"


class Delivery:
    """Dated CSV files with headers under ``root``, with a manifest of expected and delivered rows."""

    def __init__(self, spark: SparkSession, root: str, day):
        self.spark, self.root, self.day = spark, root.rstrip("/"), f"{day:%Y%m%d}"

    @property
    def _published(self) -> str:
        return f"{self.root}/published/{self.day}"

    def publish(self, files: dict[str, DataFrame]) -> DataFrame:
        """Write all files, check their counts and publish them together; returns the manifest."""
        folder = f"{self.root}/runs/{self.day}-{uuid.uuid4().hex[:12]}"
        counts = []
        for name, rows in files.items():
            counts.append((name, rows.count(), self._write(rows, f"{folder}/{name}_{self.day}.csv")))
        wrong = [f"{name}: {delivered} rows of {expected}" for name, expected, delivered in counts if delivered != expected]
        if wrong:
            raise RuntimeError(f"nothing was published, counts differ: {', '.join(wrong)}")
        self.spark.createDataFrame(counts, MANIFEST).coalesce(1).write.parquet(f"{folder}/manifest")
        named = self.spark.range(1).select(F.current_timestamp().alias("published_at"), F.lit(folder).alias("folder"))
        named.coalesce(1).write.mode("append").parquet(self._published)
        return self.manifest()

    def _write(self, rows: DataFrame, path: str) -> int:
        """Writes the rows as text and counts what can be read back."""
        text = rows.select(*(F.col(c).cast("string") for c in rows.columns))
        text.write.option("header", True).option("escape", '"').csv(path)
        return self._read(path, rows.columns).count()

    def _read(self, path: str, columns: list[str]) -> DataFrame:
        return self.spark.read.schema(", ".join(f"`{c}` string" for c in columns)).option("header", True).option("escape", '"').option("multiLine", True).csv(path)

    def folder(self) -> str | None:
        """Folder of the newest published run of the day."""
        if not path_exists(self.spark, self._published):
            return None
        return self.spark.read.parquet(self._published).orderBy(F.col("published_at").desc(), "folder").first()["folder"]

    def manifest(self) -> DataFrame | None:
        folder = self.folder()
        return folder and self.spark.read.parquet(f"{folder}/manifest")

    def read(self, name: str, columns: list[str]) -> DataFrame:
        """A published file, all columns as text."""
        return self._read(f"{self.folder()}/{name}_{self.day}.csv", columns)

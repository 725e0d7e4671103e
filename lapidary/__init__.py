"""Lapidary: Spark jobs for a jewelry insurer's data lake.

The package is a library of ``DataFrame -> DataFrame`` functions:

* ``lapidary.sources``   readers and writers for landed files, change pulls and exports;
* ``lapidary.functions`` column expressions (cleansing, keys, dates, JSON, URLs, fuzzy scores);
* ``lapidary.operators`` generic relational and temporal operators (latest row per key,
  effective-dated joins, band lookups, sessions, change handling, graph components);
* ``lapidary.plans``     the business jobs built from them (claims, premium, exposure,
  accounts, clickstream, entity resolution, scoring, data quality, privacy);
* ``lapidary.streaming`` Structured Streaming versions of the incremental loads.

Every ``run_*`` function in ``lapidary.plans`` takes ``(spark, tables_dir)`` where
``tables_dir`` holds one Parquet file or folder per table, and returns a DataFrame.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

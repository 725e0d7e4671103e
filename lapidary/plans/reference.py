"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``<name>.sql`` file beside the job modules computes the same result as the
job of that name over the lake tables registered as views; tests compare them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("lapidary.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("lapidary.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

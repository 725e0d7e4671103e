"""Data-quality checks: each returns its violation rows; no rows means the check passes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, keys: Sequence[str], count_col: str = "n_rows") -> DataFrame:
    """Keys that occur more than once."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)


def check_not_null(df: DataFrame, cols: Sequence[str], where=None) -> DataFrame:
    """Rows (under an optional condition) where a required column is null."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    rows = df if where is None else df.filter(where)
    return rows.filter(cond)


def check_missing(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose keys never reached the target."""
    return source.join(target.select(*keys).distinct(), list(keys), "left_anti")


def check_single_valued(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Keys with more than one distinct non-null value of ``col``."""
    return df.filter(F.col(col).isNotNull()).groupBy(*keys).agg(F.count_distinct(col).alias("n_values")).filter(F.col("n_values") > 1)


class CheckFailed(RuntimeError):
    """Raised when violations remain after the allow-list, or when a check cannot run."""


def enforce_checks(
    checks: dict[str, Callable[[], DataFrame]],
    allow_list: DataFrame | None,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run enabled checks, drop allow-listed violations, store the rest, fail if any remain.

    Each check returns (check_name, key_value) rows. A check that cannot be built
    or run fails the whole run instead of being skipped.
    """
    frames = []
    for name, build in checks.items():
        try:
            frames.append(build().select(F.lit(name).alias("check_name"), F.col("key_value").cast("string")))
        except Exception as exc:
            raise CheckFailed(f"check {name} could not run: {exc}") from exc
    violations = frames[0]
    for f in frames[1:]:
        violations = violations.unionByName(f)
    if allow_list is not None:
        violations = violations.join(allow_list.select("check_name", "key_value"), ["check_name", "key_value"], "left_anti")
    stored = store(violations)
    n = stored.count()
    if n:
        raise CheckFailed(f"{n} data-quality violations remain")
    return stored

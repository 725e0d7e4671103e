"""Every job that has reference SQL returns the same rows as the SQL, on two table sets."""

from __future__ import annotations

import os

import pytest

from lapidary.plans.reference import available, reference_sql
from tests.compare import assert_same, duckdb_rows, job

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, tables):
    from tests.conftest import data_root

    tables_dir = os.path.join(data_root(), tables)
    df = job(name)(spark, tables_dir)
    rows = [tuple(r) for r in df.collect()]
    ref_cols, ref_rows = duckdb_rows(tables_dir, reference_sql(name))
    assert_same(df.columns, rows, ref_cols, ref_rows)

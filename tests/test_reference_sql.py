"""Every job with reference SQL returns the same rows as DuckDB, on the small and the odd tables."""

import pytest

from compare import compare_rows, data_dir, duckdb_rows
from cyclelens.plans import analytics, dashboard, ingestion, modelling
from cyclelens.plans.oracle import reference_sql
from cyclelens.streaming import jobs as streaming

JOBS = {}
for module in (analytics, dashboard, ingestion, modelling, streaming):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, scale):
    landing = data_dir(scale)
    df = JOBS[name](spark, landing)
    rows = [tuple(r) for r in df.collect()]
    cols, ref = duckdb_rows(SQL[name], landing)
    assert list(df.columns) == cols
    assert compare_rows(rows, ref) == []

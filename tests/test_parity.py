"""Every job that has reference SQL returns the same rows as that SQL run by DuckDB.

Runs on the smallest scale factor and on the odd tables (nulls, NaN, repeated
rows and repeated keys).
"""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows, same_rows
from greenledger import jobs
from greenledger.operators.reconcile import RECONCILE_FEEDS_SQL

PAIRS = {"reconcile_feeds": RECONCILE_FEEDS_SQL}
PAIRS.update({name[:-4].lower(): getattr(jobs, name) for name in dir(jobs)
              if name.endswith("_SQL") and hasattr(jobs, name[:-4].lower())})


def test_pairs_found():
    assert len(PAIRS) >= 35


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, test_data_dir, tables, name):
    folder = f"{test_data_dir}/{tables}"
    result = getattr(jobs, name)(spark, folder)
    rows = result.collect()
    cols, expected = duckdb_rows(folder, PAIRS[name])
    assert list(result.columns) == cols
    assert same_rows(rows, expected), diff(rows, expected)

"""Every query with stated SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import os

import pytest

from ridelake.plans import jobs
from ridelake.plans.expected_sql import expected_sql
from tests.compare import assert_same_rows

ORDERED = {"hourly_patterns", "top_drivers_by_rides"}
FIXED_COLUMNS = {"latest_ride_per_id": ["ride_id", "ingestion_time", "batch_id"]}
CASES = sorted(expected_sql().items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_matches_expected_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    result = getattr(jobs, name)(spark, data_dir)
    if name in FIXED_COLUMNS:
        # Among rows tied on the greatest ingestion time any one may be returned.
        cols = FIXED_COLUMNS[name]
        result, sql = result.select(*cols), f"SELECT {', '.join(cols)} FROM ({sql})"
    assert_same_rows(result, data_dir, sql, ordered=name in ORDERED)

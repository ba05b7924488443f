"""Physical plans: pushed filters, pruned columns, no Python on JVM paths."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from ridelake.functions.json_codec import decode_rides
from ridelake.operators import metrics
from ridelake.plans.refresh import combined_aggregates, partial_aggregates
from ridelake.sources.topics import read_topic


def plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def bronze(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "bronze_rides.parquet"))


def test_aggregates_read_only_their_columns(bronze):
    p = plan(metrics.city_metrics(bronze))
    schema_line = next(line for line in p.splitlines() if "ReadSchema" in line)
    for used in ("city", "fare_usd", "distance_miles", "duration_minutes"):
        assert used in schema_line
    for unused in ("ride_id", "driver_id", "rider_id", "tip_usd", "batch_id"):
        assert unused not in schema_line
    assert "partial_avg" in p


def test_json_decode_stays_in_the_jvm(spark, sf001):
    msgs = read_topic(spark, os.path.join(sf001, "ride_messages.parquet"))
    p = plan(decode_rides(msgs))
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p
    # Filters and projections reuse the parsed struct: only the generator's argument holds a parse.
    assert [line.split(":")[0] for line in p.splitlines() if "from_json" in line] == ["Arguments"]


def test_refresh_aggregates_scan_once(bronze):
    p = plan(combined_aggregates(partial_aggregates(bronze)))
    scans = re.findall(r"^\(\d+\) Scan parquet", p, flags=re.MULTILINE)
    assert len(scans) == 1 and "Expand" in p

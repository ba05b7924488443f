"""Folding new rides in gives the tables that a full run gives, and leaves other dates alone."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ridelake.functions.calendar import with_calendar_columns
from ridelake.operators import metrics
from ridelake.plans import fold
from tests.compare import norm

LATE = 4_717_440


def _bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows.collect())


def _files(root):
    return {str(f) for f in Path(root, "clustered_rides").rglob("*.parquet")}


def test_folding_equals_a_full_run(spark, data_root, tmp_path, monkeypatch):
    root = str(tmp_path)
    rides = spark.read.parquet(os.path.join(data_root, "sf0.001", "bronze_rides.parquet"))
    older = rides.where(F.col("batch_id") < LATE)
    assert fold.fold_in_rides(spark, root, older).agg(F.sum("new_rides")).first()[0] == older.count()
    before = fold.clustered_table(root).parts(spark)

    # A run that breaks off just before its change would show leaves all tables as they were.
    with monkeypatch.context() as broken:
        broken.setattr(fold, "commit", lambda *_: (_ for _ in ()).throw(OSError("made up for the test")))
        with pytest.raises(OSError):
            fold.fold_in_rides(spark, root, rides)
    assert fold.clustered_table(root).parts(spark) == before

    run = fold.fold_in_rides(spark, root, rides)
    new_dates = {r.ride_date for r in run.collect()}
    after = fold.clustered_table(root).parts(spark)
    kept = {part.split("/")[1] for part in set(before) & set(after)}
    assert kept == {part.split("/")[1] for part in before} - {fold._date_folder(d) for d in new_dates}

    clustered = fold.clustered_table(root).read(spark).drop("part")
    assert _bag(clustered) == _bag(rides.withColumn("ride_date", F.to_date("start_time")).select(*clustered.columns))
    full = {
        "enriched_rides": with_calendar_columns(rides),
        "city_metrics": metrics.city_metrics(rides),
        "hourly_patterns": metrics.hourly_patterns(rides),
        "driver_metrics": metrics.driver_metrics(rides),
    }
    for name, want in full.items():
        got = fold.derived_table(spark, root, name).read(spark).drop("part")
        assert sorted(got.columns) == sorted(want.columns)
        rounded = [F.round(c, 6).alias(c) if c.startswith("avg_") else F.col(c) for c in want.columns]
        assert _bag(got.select(*rounded)) == _bag(want.select(*rounded)), name

    files = _files(root)
    assert fold.fold_in_rides(spark, root, rides).isEmpty() and _files(root) == files
    report = fold.folded_dates(spark, root, run)
    assert report.agg(F.sum("rides")).first()[0] == rides.count()
    assert {r.ride_date for r in report.where("rewritten").collect()} == new_dates


def test_folding_nothing(spark, tmp_path):
    none = spark.createDataFrame([], fold.BRONZE_SCHEMA)
    assert fold.fold_in_rides(spark, str(tmp_path), none).isEmpty()
    late = none.union(spark.createDataFrame([(None,) * 11 + (1, dt.datetime(2025, 1, 1))], fold.BRONZE_SCHEMA))
    assert [tuple(r) for r in fold.fold_in_rides(spark, str(tmp_path), late).collect()] == [(None, 1)]

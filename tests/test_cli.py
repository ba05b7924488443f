"""The command-line runner."""

from __future__ import annotations

import os

from ridelake.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == job_names()
    assert {"city_metrics", "ingest_ride_json", "lookup_ride_by_id"} <= set(listed)


def test_writes_a_job_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "city_metrics")
    assert main(["city_metrics", sf0001, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["city", "avg_fare", "avg_distance", "avg_duration", "total_rides"]
    assert written.count() == spark.read.parquet(os.path.join(sf0001, "bronze_rides.parquet")).select("city").distinct().count()

"""DuckDB SQL stating the expected result of queries, for tests.

Each statement reads the tables as views under their own names
(``bronze_rides``, ``ride_messages``, ...). The SQL lives in ``.sql`` files
beside the operator code that computes the same result.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent.parent

# Query name -> SQL file, relative to the package folder.
SQL_FILES: dict[str, str] = {
    "lifecycle_arrival_lag": "functions/sql/lifecycle_arrival_lag.sql",
    "latest_ride_per_id": "operators/sql/latest_ride_per_id.sql",
    "price_rides": "operators/sql/price_rides.sql",
    "tip_metrics_by_city": "operators/sql/tip_metrics_by_city.sql",
    "driver_daily_earnings": "operators/sql/driver_daily_earnings.sql",
    "canonical_city_metrics": "operators/sql/canonical_city_metrics.sql",
    "ingest_latency_by_day": "operators/sql/ingest_latency_by_day.sql",
    "arrival_rate_per_minute": "operators/sql/arrival_rate_per_minute.sql",
    "batch_sizes": "operators/sql/batch_sizes.sql",
    "city_metrics": "operators/sql/city_metrics.sql",
    "city_metrics_as_of_batch": "operators/sql/city_metrics_as_of_batch.sql",
    "city_name_variants": "operators/sql/city_name_variants.sql",
    "cluster_rides_by_time": "operators/sql/cluster_rides_by_time.sql",
    "daily_active_drivers": "operators/sql/daily_active_drivers.sql",
    "dead_letter_daily_counts": "operators/sql/dead_letter_daily_counts.sql",
    "dedup_exact_rides": "operators/sql/dedup_exact_rides.sql",
    "derive_end_time": "operators/sql/derive_end_time.sql",
    "driver_metrics": "operators/sql/driver_metrics.sql",
    "drop_null_payloads": "operators/sql/drop_null_payloads.sql",
    "duplicate_ride_ids": "operators/sql/duplicate_ride_ids.sql",
    "enrich_rides": "operators/sql/enrich_rides.sql",
    "filter_rides_by_dimension": "operators/sql/filter_rides_by_dimension.sql",
    "filter_rides_by_metric_range": "operators/sql/filter_rides_by_metric_range.sql",
    "filter_rides_by_time": "operators/sql/filter_rides_by_time.sql",
    "hourly_patterns": "operators/sql/hourly_patterns.sql",
    "late_arrivals": "operators/sql/late_arrivals.sql",
    "lookup_ride_by_id": "operators/sql/lookup_ride_by_id.sql",
    "metrics_over_time": "operators/sql/metrics_over_time.sql",
    "monthly_city_metrics": "operators/sql/monthly_city_metrics.sql",
    "null_aware_ride_counts": "operators/sql/null_aware_ride_counts.sql",
    "partition_offsets_summary": "operators/sql/partition_offsets_summary.sql",
    "recent_city_metrics": "operators/sql/recent_city_metrics.sql",
    "reconcile_ingest_counts": "operators/sql/reconcile_ingest_counts.sql",
    "retain_recent_rides": "operators/sql/retain_recent_rides.sql",
    "ride_times_epoch_ms": "operators/sql/ride_times_epoch_ms.sql",
    "ride_type_metrics": "operators/sql/ride_type_metrics.sql",
    "ride_type_mix_by_city": "operators/sql/ride_type_mix_by_city.sql",
    "rider_metrics": "operators/sql/rider_metrics.sql",
    "rides_as_of_batch": "operators/sql/rides_as_of_batch.sql",
    "scan_ride_table": "operators/sql/scan_ride_table.sql",
    "search_ride_id_tokens": "operators/sql/search_ride_id_tokens.sql",
    "slice_ride_metrics": "operators/sql/slice_ride_metrics.sql",
    "stamp_ingestion_time": "operators/sql/stamp_ingestion_time.sql",
    "top_drivers_by_rides": "operators/sql/top_drivers_by_rides.sql",
    "unknown_payload_fields": "operators/sql/unknown_payload_fields.sql",
    "weekday_hour_patterns": "operators/sql/weekday_hour_patterns.sql",
    "adhoc_ride_sql": "plans/sql/adhoc_ride_sql.sql",
    "ingest_and_refresh": "plans/sql/ingest_and_refresh.sql",
    "refresh_ride_metrics": "plans/sql/refresh_ride_metrics.sql",
    "replay_rides_to_topic": "plans/sql/replay_rides_to_topic.sql",
    "ride_topic_from_earliest": "plans/sql/ride_topic_from_earliest.sql",
    "ride_topic_from_latest": "plans/sql/ride_topic_from_latest.sql",
    "ingest_lifecycle_json": "streaming/sql/ingest_lifecycle_json.sql",
    "ingest_ride_json": "streaming/sql/ingest_ride_json.sql",
    "live_driver_metrics": "streaming/sql/live_driver_metrics.sql",
    "live_hourly_patterns": "streaming/sql/live_hourly_patterns.sql",
    "quarantine_ride_messages": "streaming/sql/quarantine_ride_messages.sql",
    "windowed_rides_per_city": "streaming/sql/windowed_rides_per_city.sql",
    "decode_lifecycle_dynamic": "functions/sql/decode_lifecycle_dynamic.sql",
    "pickup_wait_by_city": "operators/sql/pickup_wait_by_city.sql",
    "revenue_trend_by_city": "operators/sql/revenue_trend_by_city.sql",
    "rider_retention_cohorts": "operators/sql/rider_retention_cohorts.sql",
    "overlapping_driver_rides": "operators/sql/overlapping_driver_rides.sql",
    "chosen_metrics_over_time": "operators/sql/chosen_metrics_over_time.sql",
    "person_ride_history": "operators/sql/person_ride_history.sql",
    "erase_rider_data": "operators/sql/erase_rider_data.sql",
    "ride_quality_report": "operators/sql/ride_quality_report.sql",
    "live_ride_status": "streaming/sql/live_ride_status.sql",
}


# Shared common table expressions, substituted where a file names them in braces; an entry may use later ones.
SHARED_CTES: dict[str, str] = {
    "ride_status_events": "functions/sql/ride_status_events.sql",
    "decoded_ride_messages": "functions/sql/decoded_ride_messages.sql",
    "decoded_lifecycle_messages": "functions/sql/decoded_lifecycle_messages.sql",
}


def _expand(sql: str) -> str:
    for name, rel in SHARED_CTES.items():
        sql = sql.replace("{" + name + "}", (_PACKAGE / rel).read_text())
    return sql


def expected_sql() -> dict[str, str]:
    return {name: _expand((_PACKAGE / rel).read_text()) for name, rel in SQL_FILES.items()}

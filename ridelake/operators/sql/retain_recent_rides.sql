-- Rows ingested at or after 2025-06-30 00:00 UTC minus 168 hours.
SELECT * FROM bronze_rides WHERE ingestion_time >= TIMESTAMPTZ '2025-06-30 00:00:00+00' - INTERVAL 168 HOUR

-- Rows and ride-end-to-ingestion lag per UTC ingestion day.
SELECT CAST(ingestion_time AS DATE) AS ingest_date, count(*) AS rides,
       avg((epoch_us(ingestion_time) - epoch_us(end_time)) / 1000000.0) AS avg_lag_seconds,
       max((epoch_us(ingestion_time) - epoch_us(end_time)) / 1000000.0) AS max_lag_seconds,
       count(*) FILTER (WHERE (epoch_us(ingestion_time) - epoch_us(end_time)) / 1000000.0 > 3600) AS late_rides
FROM bronze_rides GROUP BY 1

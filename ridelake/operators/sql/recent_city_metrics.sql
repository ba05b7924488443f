-- City metrics over rows ingested in the 168 hours before 2025-06-30 00:00 UTC, or later.
SELECT city,
       avg(CAST(fare_usd AS DOUBLE)) AS avg_fare,
       avg(CAST(distance_miles AS DOUBLE)) AS avg_distance,
       avg(CAST(duration_minutes AS DOUBLE)) AS avg_duration,
       count(*) AS total_rides
FROM bronze_rides
WHERE ingestion_time >= TIMESTAMPTZ '2025-06-30 00:00:00+00' - INTERVAL 168 HOUR
GROUP BY city

-- Three metrics per ride type and hour of the end time.
SELECT date_trunc('hour', end_time) AS bucket, ride_type, sum(CAST(fare_usd AS DOUBLE)) AS fare_sum,
  avg(CAST(distance_miles AS DOUBLE)) AS distance_avg, max(duration_minutes) AS duration_max
FROM bronze_rides GROUP BY 1, 2

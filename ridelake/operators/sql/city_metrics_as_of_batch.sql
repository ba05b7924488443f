-- City metrics over the rows committed by batch 3162239 or earlier.
SELECT city,
       avg(CAST(fare_usd AS DOUBLE)) AS avg_fare,
       avg(CAST(distance_miles AS DOUBLE)) AS avg_distance,
       avg(CAST(duration_minutes AS DOUBLE)) AS avg_duration,
       count(*) AS total_rides
FROM bronze_rides
WHERE batch_id <= 3162239
GROUP BY city

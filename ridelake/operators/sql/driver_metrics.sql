-- Ride count, mean fare and mean distance per driver.
SELECT driver_id, count(*) AS total_rides,
       avg(CAST(fare_usd AS DOUBLE)) AS avg_fare,
       avg(CAST(distance_miles AS DOUBLE)) AS avg_distance
FROM bronze_rides
GROUP BY driver_id

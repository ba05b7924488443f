-- Ride count, total spend and mean distance per rider.
SELECT rider_id, count(*) AS total_rides,
       sum(CAST(fare_usd AS DOUBLE)) AS total_fare,
       avg(CAST(distance_miles AS DOUBLE)) AS avg_distance
FROM bronze_rides
GROUP BY rider_id

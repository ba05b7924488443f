-- Driver metrics over every accepted ride message.
WITH {decoded_ride_messages}
SELECT driver_id, count(*) AS total_rides, avg(CAST(fare_usd AS DOUBLE)) AS avg_fare,
       avg(CAST(distance_miles AS DOUBLE)) AS avg_distance
FROM decoded_rides GROUP BY driver_id

-- Ride count and mean fare, distance and duration per ride type.
SELECT ride_type, count(*) AS total_rides,
       avg(CAST(fare_usd AS DOUBLE)) AS avg_fare,
       avg(CAST(distance_miles AS DOUBLE)) AS avg_distance,
       avg(CAST(duration_minutes AS DOUBLE)) AS avg_duration
FROM bronze_rides
GROUP BY ride_type

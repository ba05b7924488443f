-- City metrics over every accepted ride message.
WITH {decoded_ride_messages}
SELECT city, avg(CAST(fare_usd AS DOUBLE)) AS avg_fare, avg(CAST(distance_miles AS DOUBLE)) AS avg_distance,
       avg(CAST(duration_minutes AS DOUBLE)) AS avg_duration, count(*) AS total_rides
FROM decoded_rides GROUP BY city

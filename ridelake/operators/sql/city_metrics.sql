-- Mean fare, distance and duration and ride count per city.
SELECT city,
       avg(CAST(fare_usd AS DOUBLE)) AS avg_fare,
       avg(CAST(distance_miles AS DOUBLE)) AS avg_distance,
       avg(CAST(duration_minutes AS DOUBLE)) AS avg_duration,
       count(*) AS total_rides
FROM bronze_rides
GROUP BY city

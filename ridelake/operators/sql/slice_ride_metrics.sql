-- Fare, distance and duration aggregates per city and ride type.
SELECT city, ride_type, count(*) AS rides,
       sum(CAST(fare_usd AS DOUBLE)) AS fare_sum,
       avg(CAST(fare_usd AS DOUBLE)) AS fare_avg,
       min(CAST(fare_usd AS DOUBLE)) AS fare_min,
       max(CAST(fare_usd AS DOUBLE)) AS fare_max,
       sum(CAST(distance_miles AS DOUBLE)) AS distance_sum,
       avg(CAST(duration_minutes AS DOUBLE)) AS duration_avg
FROM bronze_rides
GROUP BY 1, 2

-- Rides, present and missing fares, mean fare and missing starts per city.
SELECT city, count(*) AS total_rides, count(fare_usd) AS fares_present,
       count(*) FILTER (WHERE fare_usd IS NULL) AS fares_missing,
       avg(CAST(fare_usd AS DOUBLE)) AS avg_fare,
       count(*) FILTER (WHERE start_time IS NULL) AS missing_start
FROM bronze_rides
GROUP BY city

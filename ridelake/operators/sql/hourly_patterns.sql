-- Rides per city and UTC hour of day, summed over all days.
SELECT city, CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS rides_per_hour
FROM bronze_rides
GROUP BY 1, 2
ORDER BY city NULLS FIRST, hour NULLS FIRST

-- Rides per city, day of week (1 is Sunday) and UTC hour.
SELECT city, CAST(dayofweek(start_time) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS rides
FROM bronze_rides
GROUP BY 1, 2, 3

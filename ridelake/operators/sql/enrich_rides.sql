-- Every row plus hour, day of week (1 is Sunday), month and year of the start, in UTC.
SELECT *, CAST(hour(start_time) AS INTEGER) AS hour, CAST(dayofweek(start_time) + 1 AS INTEGER) AS day_of_week,
       CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year
FROM bronze_rides

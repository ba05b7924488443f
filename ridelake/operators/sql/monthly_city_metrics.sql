-- Ride count and mean fare per city and calendar month of the start.
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month, city,
       count(*) AS total_rides, avg(CAST(fare_usd AS DOUBLE)) AS avg_fare
FROM bronze_rides
GROUP BY 1, 2, 3

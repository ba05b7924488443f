-- Distinct drivers and rides per UTC start day and city.
SELECT CAST(start_time AS DATE) AS ride_date, city,
       count(DISTINCT driver_id) AS active_drivers, count(*) AS rides
FROM bronze_rides
WHERE start_time IS NOT NULL AND driver_id IS NOT NULL
GROUP BY 1, 2

-- The ten drivers with most rides, ties by driver id.
SELECT CAST(row_number() OVER (ORDER BY total_rides DESC, driver_id) AS INTEGER) AS rank, driver_id, total_rides
FROM (SELECT driver_id, count(*) AS total_rides FROM bronze_rides WHERE driver_id IS NOT NULL GROUP BY 1)
ORDER BY rank
LIMIT 10

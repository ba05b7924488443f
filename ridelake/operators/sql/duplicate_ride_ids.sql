-- Ride ids on two or more rows, with the number of distinct records sharing each.
WITH r AS (
  SELECT ride_id, count(*) AS n
  FROM bronze_rides WHERE ride_id IS NOT NULL
  GROUP BY ride_id, city, ride_type, start_time, end_time, duration_minutes, distance_miles, fare_usd,
           driver_id, rider_id)
SELECT ride_id, sum(n)::BIGINT AS row_count, count(*) AS distinct_records
FROM r GROUP BY ride_id HAVING sum(n) >= 2

-- For each ride id, a row with the greatest ingestion time (any one of tied rows).
SELECT ride_id, city, ride_type, start_time, end_time, duration_minutes, distance_miles, fare_usd, driver_id,
       rider_id, tip_usd, batch_id, ingestion_time
FROM bronze_rides WHERE ride_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY ingestion_time DESC) = 1

-- Accepted rides plus the arrival time in whole epoch milliseconds.
WITH {decoded_ride_messages}
SELECT ride_id, city, ride_type, start_time, end_time, duration_minutes, distance_miles, fare_usd, driver_id, rider_id,
       CAST(floor(epoch_us("timestamp") / 1000) AS BIGINT) AS ingestion_time
FROM decoded_rides

-- Accepted JSON ride messages as rides, copies included.
WITH {decoded_ride_messages}
SELECT ride_id, city, ride_type, start_time, end_time, duration_minutes, distance_miles, fare_usd, driver_id, rider_id
FROM decoded_rides

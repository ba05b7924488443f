-- One row per distinct combination of the ten ride columns.
SELECT DISTINCT ride_id, city, ride_type, start_time, end_time, duration_minutes, distance_miles, fare_usd,
       driver_id, rider_id
FROM bronze_rides

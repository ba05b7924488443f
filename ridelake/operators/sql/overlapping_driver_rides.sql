-- Distinct rides that overlap another ride of the same driver, found pair by pair.
WITH r AS (
  SELECT *, row_number() OVER () AS id FROM (
    SELECT DISTINCT ride_id, city, ride_type, start_time, end_time, duration_minutes, distance_miles, fare_usd,
      driver_id, rider_id
    FROM bronze_rides
    WHERE driver_id IS NOT NULL AND end_time > start_time AND end_time <= start_time + INTERVAL 24 HOUR))
SELECT a.driver_id, a.ride_id, a.start_time, a.end_time, count(*) AS overlaps
FROM r a JOIN r b ON a.driver_id = b.driver_id AND a.id <> b.id AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY a.id, a.driver_id, a.ride_id, a.start_time, a.end_time

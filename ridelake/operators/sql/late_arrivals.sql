-- Accepted rides that arrived more than 3600 whole seconds after they ended.
WITH {decoded_ride_messages}
SELECT * FROM (
  SELECT "partition", "offset", ride_id, city, end_time, "timestamp" AS arrived_at,
         CAST(trunc((epoch_us("timestamp") - epoch_us(end_time)) / 1000000.0) AS BIGINT) AS lateness_seconds
  FROM decoded_rides WHERE end_time IS NOT NULL)
WHERE lateness_seconds > 3600

-- The latest event of every ride.
WITH {ride_status_events},
timed AS (SELECT * FROM ride_status_events WHERE event_type IS NOT NULL AND event_datetime IS NOT NULL)
SELECT ride_id, event_type AS status, event_datetime AS status_since,
  min(event_datetime) OVER (PARTITION BY ride_id) AS first_event
FROM timed
QUALIFY row_number() OVER (
  PARTITION BY ride_id ORDER BY event_datetime DESC, arrived_at DESC, "partition" DESC, "offset" DESC) = 1

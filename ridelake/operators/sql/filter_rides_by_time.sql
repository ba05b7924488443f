-- Rides starting in November 2024 (UTC), half-open.
SELECT * FROM bronze_rides
WHERE start_time >= TIMESTAMPTZ '2024-11-01 00:00:00+00' AND start_time < TIMESTAMPTZ '2024-12-01 00:00:00+00'

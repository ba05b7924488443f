-- Seconds from request to start per city, with exact percentiles by rank.
WITH {ride_status_events},
waits AS (
  SELECT ride_id,
    CAST(epoch(min(event_datetime) FILTER (event_type = 'ride started'))
       - epoch(min(event_datetime) FILTER (event_type = 'ride_requested')) AS BIGINT) AS wait
  FROM ride_status_events GROUP BY ride_id),
ranked AS (
  SELECT city, wait, row_number() OVER (PARTITION BY city ORDER BY wait) AS place, count(*) OVER (PARTITION BY city) AS n
  FROM waits LEFT JOIN ride_cities USING (ride_id) WHERE wait >= 0)
SELECT city, count(*) AS rides, avg(wait) AS avg_wait,
  max(wait) FILTER (place = (n + 1) // 2) AS median_wait,
  max(wait) FILTER (place = (9 * n + 9) // 10) AS p90_wait
FROM ranked GROUP BY city

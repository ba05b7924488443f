-- Rows carrying the ride id found on the most rows (ties: smallest id).
WITH pick AS (SELECT ride_id FROM bronze_rides WHERE ride_id IS NOT NULL
              GROUP BY ride_id ORDER BY count(*) DESC, ride_id LIMIT 1)
SELECT * FROM bronze_rides WHERE ride_id = (SELECT ride_id FROM pick)

-- Start plus duration minutes, and whether it equals the stored end.
SELECT ride_id, start_time, duration_minutes, end_time,
       start_time + duration_minutes * INTERVAL 1 MINUTE AS derived_end_time,
       (start_time + duration_minutes * INTERVAL 1 MINUTE) = end_time AS end_matches
FROM bronze_rides

-- Top-level fields outside the ride schema among payloads that are exactly one JSON object.
WITH docs AS (SELECT "timestamp", try(decode(value)) AS txt FROM ride_messages),
     objs AS (SELECT "timestamp", list_distinct(json_keys(txt)) AS keys FROM docs
              WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'),
     fields AS (SELECT "timestamp", unnest(keys) AS field_name FROM objs)
SELECT field_name, count(*) AS messages, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM fields
WHERE field_name NOT IN ('ride_id', 'city', 'ride_type', 'start_time', 'end_time', 'duration_minutes',
                         'distance_miles', 'fare_usd', 'driver_id', 'rider_id')
GROUP BY field_name

-- Accepted lifecycle events that name their ride; a field of the wrong type rejects the message.
lifecycle_messages AS (SELECT * FROM ride_status_messages),
{decoded_lifecycle_messages},
ride_status_events AS (
  SELECT json_extract_string(doc, '$.ride_id') AS ride_id,
         json_extract_string(doc, '$.event_type') AS event_type,
         CASE WHEN regexp_full_match(json_extract_string(doc, '$.event_datetime'), '[0-9]{4}(-[0-9]{2}){5}')
              THEN try_strptime(json_extract_string(doc, '$.event_datetime'), '%Y-%m-%d-%H-%M-%S') END AS event_datetime,
         "timestamp" AS arrived_at, "partition", "offset"
  FROM decoded_lifecycle_messages
  WHERE accepted AND json_type(doc, '$.ride_id') = 'VARCHAR'
    AND coalesce(json_type(doc, '$.event_type'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(doc, '$.event_datetime'), 'NULL') IN ('VARCHAR', 'NULL')),
ride_cities AS (SELECT ride_id, min(city) AS city FROM bronze_rides GROUP BY ride_id)

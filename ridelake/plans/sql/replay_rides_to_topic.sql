-- Every stored payload, keyless, on the replay topic.
SELECT CAST(NULL AS BLOB) AS key, value, 'ride-replay' AS topic FROM ride_messages

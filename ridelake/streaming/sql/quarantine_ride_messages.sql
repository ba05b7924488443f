-- Rejected ride messages with their envelope and the error tag.
WITH {decoded_ride_messages}
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType, headers, 'Malformed record' AS error
FROM decoded_ride_messages WHERE NOT accepted

-- Messages, accepted and rejected per partition, with the greatest offset.
WITH {decoded_ride_messages}
SELECT "partition", count(*) AS messages, count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE NOT accepted) AS rejected, max("offset") AS max_offset
FROM decoded_ride_messages GROUP BY 1

-- Messages and payload bytes per UTC arrival minute.
SELECT date_trunc('minute', "timestamp") AS minute, count(*) AS messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS payload_bytes
FROM ride_messages GROUP BY 1

-- Start and end as epoch milliseconds, floored.
SELECT ride_id, CAST(floor(epoch_us(start_time) / 1000) AS BIGINT) AS start_ms,
       CAST(floor(epoch_us(end_time) / 1000) AS BIGINT) AS end_ms
FROM bronze_rides

-- Messages past the greatest offset each partition held at 2025-01-01 00:00 UTC.
WITH p AS (SELECT "partition", max("offset") AS start_offset FROM ride_messages
           WHERE "timestamp" <= TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY 1)
SELECT m.* FROM ride_messages m LEFT JOIN p USING ("partition")
WHERE p.start_offset IS NULL OR m."offset" > p.start_offset

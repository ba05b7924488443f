-- Offsets, gaps, arrival range and NULL payloads per topic partition.
SELECT "partition", count(*) AS rows, count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS gaps,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM ride_messages GROUP BY 1

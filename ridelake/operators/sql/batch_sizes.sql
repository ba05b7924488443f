-- Rows, ingestion range and late rows per micro-batch.
SELECT batch_id, count(*) AS rows, min(ingestion_time) AS first_ingestion, max(ingestion_time) AS last_ingestion,
       count(*) FILTER (WHERE end_time < ingestion_time - INTERVAL 1 HOUR) AS late_rows
FROM bronze_rides
GROUP BY batch_id

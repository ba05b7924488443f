-- Rows committed by batch 3162239 or earlier.
SELECT * FROM bronze_rides WHERE batch_id <= 3162239

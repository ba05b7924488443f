-- Rides of everyone but two riders.
SELECT * FROM bronze_rides WHERE rider_id IS NULL OR rider_id NOT IN ('RIDER-100000', 'RIDER-204729')

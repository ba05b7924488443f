-- Row counts of the three raw tables.
SELECT 'bronze_rides' AS table_name, count(*) AS row_count FROM bronze_rides
UNION ALL SELECT 'ride_messages', count(*) FROM ride_messages
UNION ALL SELECT 'lifecycle_messages', count(*) FROM lifecycle_messages

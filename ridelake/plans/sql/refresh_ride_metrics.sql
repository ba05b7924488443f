-- Rows each derived table holds after a refresh.
SELECT 'enriched_rides' AS table_name, count(*) AS row_count FROM bronze_rides
UNION ALL SELECT 'city_metrics', count(DISTINCT coalesce(city, chr(0) || 'null')) FROM bronze_rides
UNION ALL SELECT 'hourly_patterns', count(*) FROM (SELECT DISTINCT city, hour(start_time) FROM bronze_rides)
UNION ALL SELECT 'driver_metrics', count(DISTINCT coalesce(driver_id, chr(0) || 'null')) FROM bronze_rides

-- City metrics with spellings merged by canonical form (NFC, trimmed, lower-cased).
SELECT lower(trim(nfc_normalize(city))) AS canonical, count(DISTINCT city) AS spellings, count(*) AS total_rides,
       avg(CAST(fare_usd AS DOUBLE)) AS avg_fare, avg(CAST(distance_miles AS DOUBLE)) AS avg_distance,
       avg(CAST(duration_minutes AS DOUBLE)) AS avg_duration
FROM bronze_rides GROUP BY 1

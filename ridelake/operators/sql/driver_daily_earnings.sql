-- Rides, fares, tips and minutes per driver and UTC start day.
SELECT driver_id, CAST(start_time AS DATE) AS ride_date, count(*) AS rides,
       sum(CAST(fare_usd AS DOUBLE)) AS fare_total, sum(CAST(tip_usd AS DOUBLE)) AS tip_total,
       CAST(sum(duration_minutes) AS BIGINT) AS minutes_driven
FROM bronze_rides GROUP BY 1, 2

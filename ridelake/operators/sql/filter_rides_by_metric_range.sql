-- Rides with fare in [20.5, 30.25] and distance in [5, 10], compared as 32-bit floats.
SELECT * FROM bronze_rides
WHERE fare_usd BETWEEN CAST(20.5 AS FLOAT) AND CAST(30.25 AS FLOAT)
  AND distance_miles BETWEEN CAST(5 AS FLOAT) AND CAST(10 AS FLOAT)
  AND NOT isnan(fare_usd) AND NOT isnan(distance_miles)

-- Each ride type's share of its city's rides.
WITH t AS (SELECT city, ride_type, count(*) AS rides FROM bronze_rides GROUP BY 1, 2)
SELECT city, ride_type, rides,
       sum(rides) OVER (PARTITION BY city) AS city_rides,
       rides / sum(rides) OVER (PARTITION BY city) AS share
FROM t

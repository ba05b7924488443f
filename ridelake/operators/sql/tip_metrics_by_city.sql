-- Rides, tipped rides, mean tip and tip share of fares per city.
SELECT city, count(*) AS rides, count(*) FILTER (WHERE tip_usd > 0) AS tipped_rides,
       avg(CAST(tip_usd AS DOUBLE)) AS avg_tip,
       sum(CAST(tip_usd AS DOUBLE)) FILTER (WHERE tip_usd IS NOT NULL AND fare_usd IS NOT NULL)
         / sum(CAST(fare_usd AS DOUBLE)) FILTER (WHERE tip_usd IS NOT NULL AND fare_usd IS NOT NULL) AS tip_share
FROM bronze_rides GROUP BY city

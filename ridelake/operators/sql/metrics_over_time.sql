-- Ride count and mean fare per UTC start day and city.
SELECT date_trunc('day', start_time) AS bucket, city, count(*) AS rides,
       avg(CAST(fare_usd AS DOUBLE)) AS avg_fare
FROM bronze_rides
GROUP BY 1, 2

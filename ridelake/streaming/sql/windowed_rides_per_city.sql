-- Rides and mean fare per city per one-hour window of start time.
WITH {decoded_ride_messages}
SELECT date_trunc('hour', start_time) AS window_start, date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end,
       city, count(*) AS rides, avg(CAST(fare_usd AS DOUBLE)) AS avg_fare
FROM decoded_rides WHERE start_time IS NOT NULL GROUP BY 1, 2, 3

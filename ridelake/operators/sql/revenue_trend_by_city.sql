-- Daily revenue per city; each mean is summed anew from the days it covers.
WITH daily AS (
  SELECT CAST(start_time AS DATE) AS ride_date, city,
    coalesce(sum(CAST(fare_usd AS DOUBLE)) FILTER (NOT isnan(fare_usd)), 0) AS revenue
  FROM bronze_rides WHERE start_time IS NOT NULL GROUP BY 1, 2)
SELECT d.ride_date, d.city, any_value(d.revenue) AS revenue,
  coalesce(sum(e.revenue) FILTER (e.ride_date > d.ride_date - 7), 0) / 7 AS avg_7_days,
  coalesce(sum(e.revenue) FILTER (e.ride_date <= d.ride_date - 7), 0) / 7 AS avg_7_days_before
FROM daily d JOIN daily e
  ON d.city IS NOT DISTINCT FROM e.city AND e.ride_date BETWEEN d.ride_date - 13 AND d.ride_date
GROUP BY d.ride_date, d.city

-- Riders of each first month who ride again in later months.
WITH months AS (
  SELECT DISTINCT rider_id, CAST(date_trunc('month', start_time) AS DATE) AS month
  FROM bronze_rides WHERE rider_id IS NOT NULL AND start_time IS NOT NULL),
firsts AS (SELECT rider_id, min(month) AS cohort_month FROM months GROUP BY rider_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_riders FROM firsts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
  count(*) AS active_riders, any_value(cohort_riders) AS cohort_riders, count(*) / any_value(cohort_riders) AS retention
FROM months JOIN firsts USING (rider_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month

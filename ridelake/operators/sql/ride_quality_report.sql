-- Failing rows per ingestion day and check.
WITH t AS (
  SELECT *, count(*) OVER (PARTITION BY ride_id, city, ride_type, start_time, end_time, duration_minutes,
                           distance_miles, fare_usd, driver_id, rider_id) AS copies,
    CASE WHEN distance_miles IS NULL OR duration_minutes IS NULL OR isnan(distance_miles) THEN NULL
         ELSE CAST(round(5 + 2 * round(TRY_CAST(CAST(distance_miles AS DOUBLE) AS DECIMAL(38, 20)), 2)
                         + 0.5 * duration_minutes, 2) AS FLOAT) END AS tariff
  FROM bronze_rides),
checked AS (
  SELECT CAST(ingestion_time AS DATE) AS ingestion_date, unnest([
    {'name': 'missing:ride_id', 'bad': ride_id IS NULL},
    {'name': 'missing:city', 'bad': city IS NULL},
    {'name': 'missing:ride_type', 'bad': ride_type IS NULL},
    {'name': 'missing:start_time', 'bad': start_time IS NULL},
    {'name': 'missing:end_time', 'bad': end_time IS NULL},
    {'name': 'missing:duration_minutes', 'bad': duration_minutes IS NULL},
    {'name': 'missing:distance_miles', 'bad': distance_miles IS NULL},
    {'name': 'missing:fare_usd', 'bad': fare_usd IS NULL},
    {'name': 'missing:driver_id', 'bad': driver_id IS NULL},
    {'name': 'missing:rider_id', 'bad': rider_id IS NULL},
    {'name': 'duration', 'bad': duration_minutes NOT BETWEEN 5 AND 60},
    {'name': 'distance', 'bad': isnan(distance_miles) OR distance_miles NOT BETWEEN 1 AND 20},
    {'name': 'fare', 'bad': isnan(fare_usd) OR abs(CAST(fare_usd AS DOUBLE) - CAST(tariff AS DOUBLE)) > 0.005},
    {'name': 'end_time', 'bad': end_time <> start_time + duration_minutes * INTERVAL 1 MINUTE},
    {'name': 'repeated', 'bad': copies > 1}]) AS c
  FROM t)
SELECT ingestion_date, c.name AS "check", count(*) AS "rows", count(*) FILTER (c.bad) AS failed,
  count(*) FILTER (c.bad) / count(*) AS failed_share
FROM checked GROUP BY 1, 2

-- Accepted lifecycle events per UTC arrival day, with the lag in hours from the stated time to arrival.
WITH {decoded_lifecycle_messages}
SELECT CAST(arrived_at AS DATE) AS arrival_date, count(*) AS events, count(event_datetime) AS parsed,
       avg((epoch_us(arrived_at) - epoch_us(event_datetime)) / 3600000000.0) AS avg_lag_hours,
       min((epoch_us(arrived_at) - epoch_us(event_datetime)) / 3600000000.0) AS min_lag_hours,
       max((epoch_us(arrived_at) - epoch_us(event_datetime)) / 3600000000.0) AS max_lag_hours
FROM lifecycle_events GROUP BY 1

-- Tariff fare: 5 + 2 x miles (rounded half-up to cents) + 0.5 x minutes, rounded to cents, as FLOAT.
SELECT ride_id, fare_usd,
       CASE WHEN distance_miles IS NULL OR duration_minutes IS NULL OR isnan(distance_miles) THEN NULL
            ELSE CAST(round(5 + 2 * round(TRY_CAST(CAST(distance_miles AS DOUBLE) AS DECIMAL(38, 20)), 2)
                            + 0.5 * duration_minutes, 2) AS FLOAT) END AS tariff_fare
FROM bronze_rides

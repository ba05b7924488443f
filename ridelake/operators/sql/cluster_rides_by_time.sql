-- Every row plus its UTC start date.
SELECT *, CAST(start_time AS DATE) AS ride_date FROM bronze_rides

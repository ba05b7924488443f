-- Every row of the rides table.
SELECT * FROM bronze_rides

-- Rows where '40417' is a dash-separated token of the ride, driver or rider id, any case.
SELECT * FROM bronze_rides
WHERE coalesce(list_contains(string_split(lower(ride_id), '-'), '40417'), false)
   OR coalesce(list_contains(string_split(lower(driver_id), '-'), '40417'), false)
   OR coalesce(list_contains(string_split(lower(rider_id), '-'), '40417'), false)

-- Rides of one driver or one rider.
SELECT * FROM bronze_rides WHERE driver_id = 'DRIVER-40417' OR rider_id = 'RIDER-100000'

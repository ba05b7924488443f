-- Premium rides in Kessick or Orrindale, exact text.
SELECT * FROM bronze_rides WHERE city IN ('Kessick', 'Orrindale') AND ride_type = 'premium'

-- Rides per city and UTC hour over every accepted ride message.
WITH {decoded_ride_messages}
SELECT city, CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS rides_per_hour
FROM decoded_rides GROUP BY 1, 2

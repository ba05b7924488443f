-- Every message of the ride topic, envelope unchanged.
SELECT * FROM ride_messages

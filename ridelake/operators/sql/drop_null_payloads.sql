-- Every message with a payload, envelope unchanged.
SELECT * FROM ride_messages WHERE value IS NOT NULL

-- Accepted lifecycle events with parsed wall-clock times.
WITH {decoded_lifecycle_messages}
SELECT event_id, event_datetime, event_type FROM lifecycle_events

"""Tables and topics: reading, appending, overwriting and publishing."""

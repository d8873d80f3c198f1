-- The typed records of the log.
SELECT timestamp, message_type, trace_id, details FROM located_records

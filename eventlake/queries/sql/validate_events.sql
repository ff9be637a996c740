SELECT line_id, file_name, reason FROM checked_events WHERE reason IS NOT NULL

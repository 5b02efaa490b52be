-- The records of all accepted lines.
SELECT * EXCLUDE (file_name, status) FROM $parsed_lines WHERE status = 'accepted'

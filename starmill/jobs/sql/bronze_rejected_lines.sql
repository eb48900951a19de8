-- The delivered lines that cannot be loaded.
SELECT folder, file_name, line_no, line_text, reason, column_name FROM judged_lines WHERE reason IS NOT NULL

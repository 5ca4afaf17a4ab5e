-- uses: delivered_lines
SELECT file_id, line_no, file_name, reason, bad_column, line_text
FROM delivered_lines
WHERE reason IS NOT NULL

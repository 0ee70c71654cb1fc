WITH lines AS ${parsed_sheet_lines}
SELECT * EXCLUDE (received_at) FROM lines WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT file_name, line_no, outcome FROM lines WHERE outcome <> 'loaded'

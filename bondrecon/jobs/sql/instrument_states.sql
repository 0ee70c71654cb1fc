-- Each instrument's exported row, which has no edit_id, and its distinct edits.
SELECT DISTINCT * FROM instrument_edits
UNION ALL BY NAME
SELECT * EXCLUDE (peril, trigger_type, notes) FROM instruments

WITH latest AS (
    SELECT DISTINCT ON (instrument_id) * FROM ${instrument_states} ORDER BY edit_id DESC NULLS LAST
)
SELECT latest.* EXCLUDE (edit_id, edited_at), peril, trigger_type, notes, edit_id AS last_edit_id
FROM latest LEFT JOIN instruments ON instruments.instrument_id = latest.instrument_id

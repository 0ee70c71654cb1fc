WITH starts AS (
    SELECT *, upper(rtrim(status, ' ')) AS status_key
    FROM ${instrument_states}
    WINDOW history AS (PARTITION BY instrument_id ORDER BY edit_id NULLS FIRST)
    QUALIFY row_number() OVER history = 1
         OR status_key IS DISTINCT FROM lag(upper(rtrim(status, ' '))) OVER history
         OR instrument_deleted IS DISTINCT FROM lag(instrument_deleted) OVER history
)
SELECT instrument_id, (row_number() OVER history)::INT AS period_no, status_key, instrument_deleted,
       edited_at AS valid_from, lead(edited_at) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY instrument_id ORDER BY edit_id NULLS FIRST)

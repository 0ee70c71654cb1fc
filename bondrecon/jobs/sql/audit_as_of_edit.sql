-- The second table stands in for the instruments in the reports that are included below.
WITH states AS (
    SELECT DISTINCT ON (instrument_id) * RENAME (edit_id AS last_edit_id)
    FROM (
        FROM instruments
        UNION ALL BY NAME
        FROM instrument_edits WHERE edited_at <= TIMESTAMP '2024-07-12 12:00:00'
    )
    ORDER BY edit_id DESC NULLS LAST
), instruments AS (
    FROM states
)
SELECT TIMESTAMP '2024-07-12 12:00:00' AS as_of, audit.* EXCLUDE (run_date), last_edit_id
FROM ${book_audit_job} audit JOIN states USING (instrument_id)

WITH bonds AS (
    SELECT instrument_id, upper(regexp_replace(instrument_name, '[^A-Za-z0-9]', '', 'g')) AS sought
    FROM ${missing_cusip}
), named AS (
    SELECT DISTINCT cusip_key, upper(regexp_replace(bond_name, '[^A-Za-z0-9]', '', 'g')) AS known
    FROM ${sheet_rows}
    WHERE length(cusip_key) = 9
), nearest AS (
    SELECT instrument_id, cusip_key, levenshtein(sought, known)::INT AS edit_distance
    FROM bonds JOIN named ON levenshtein(sought, known) <= 2
    WHERE sought <> '' AND known <> ''
    QUALIFY edit_distance = min(edit_distance) OVER (PARTITION BY instrument_id)
)
SELECT instrument_id, edit_distance, count(DISTINCT cusip_key) AS candidate_keys,
       min(cusip_key) AS suggested_cusip
FROM bonds LEFT JOIN nearest USING (instrument_id)
GROUP BY ALL

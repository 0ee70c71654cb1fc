SELECT DATE '2024-06-28' AS run_date, *
FROM (
    SELECT 'ActiveCAT' AS report, * FROM ${active_bonds}
    UNION ALL BY NAME
    SELECT 'MissingCUSIP' AS report, sponsor_id, instrument_id, instrument_name
    FROM ${missing_cusip}
    UNION ALL BY NAME
    SELECT 'PrincipalMismatch' AS report, * FROM ${principal_mismatches}
    UNION ALL BY NAME
    SELECT 'SpreadMismatch' AS report, * FROM ${spread_mismatches}
)

SELECT column_name, code_value, count(*) AS row_count
FROM (
    SELECT 'status' AS column_name, status AS code_value FROM instruments
    UNION ALL SELECT 'security_type', security_type FROM instruments
    UNION ALL SELECT 'inuring_seq', inuring_seq FROM terms
    UNION ALL SELECT 'vendor', vendor FROM analyses
)
WHERE code_value IS NOT NULL
GROUP BY ALL
ORDER BY column_name, row_count DESC

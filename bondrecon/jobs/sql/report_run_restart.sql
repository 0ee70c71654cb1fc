WITH written AS (
    SELECT report FROM ${book_audit_job}
    UNION ALL SELECT feed FROM ${broker_digest_job}
    UNION ALL SELECT unnest(['changes', 'series']) FROM ${weekly_changes}
    UNION ALL SELECT 'summary'
), expected AS (
    SELECT 'book_audit_job' AS job,
           unnest(['ActiveCAT', 'MissingCUSIP', 'PrincipalMismatch', 'SpreadMismatch']) AS report
    UNION ALL SELECT 'broker_digest_job', unnest(['quotes_ak', 'quotes_swissre', 'quotes_rbc'])
    UNION ALL SELECT 'weekly_change_job', unnest(['changes', 'summary', 'series'])
)
SELECT DATE '2024-06-28' AS run_date, job, expected.report, count(written.report) AS row_count
FROM expected LEFT JOIN written ON written.report = expected.report
GROUP BY ALL

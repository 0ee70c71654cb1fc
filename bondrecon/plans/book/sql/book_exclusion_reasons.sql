WITH counts AS (SELECT instrument_id, count(*) AS book_rows FROM ${book_rows} GROUP BY ALL)
SELECT i.instrument_id,
       CASE
           WHEN i.instrument_deleted IS NOT FALSE THEN 'deleted'
           WHEN upper(rtrim(i.security_type, ' ')) IS DISTINCT FROM 'CAT BOND' THEN 'security_type'
           WHEN (upper(rtrim(i.status, ' ')) IN ('BOUND', 'ON HOLD')) IS NOT TRUE THEN 'status'
           WHEN contains(lower(i.instrument_name), 'test') IS NOT FALSE THEN 'instrument_name'
           WHEN s.sponsor_id IS NULL THEN 'no_sponsor'
           WHEN s.sponsor_deleted IS NOT FALSE THEN 'sponsor_deleted'
           WHEN regexp_matches(lower(s.sponsor_name), 'demo|test') IS NOT FALSE THEN 'sponsor_name'
           WHEN NOT EXISTS (
               FROM terms t
               WHERE t.instrument_id = i.instrument_id AND rtrim(t.inuring_seq, ' ') = '1'
           ) THEN 'no_first_layer'
           WHEN c.book_rows IS NULL THEN 'no_default_analysis'
           ELSE 'active'
       END AS reason,
       coalesce(c.book_rows, 0) AS book_rows
FROM instruments i
LEFT JOIN sponsors s ON s.sponsor_id = i.sponsor_id
LEFT JOIN counts c ON c.instrument_id = i.instrument_id

WITH bonds AS (
    SELECT DISTINCT ON (instrument_id) *
    FROM ${book_rows}
    WHERE principal_amount > 0
    ORDER BY principal_amount DESC, annual_spread_pct DESC NULLS LAST
)
SELECT ['both', 'peril', 'trigger', 'total'][grouping(peril, trigger_type) + 1] AS grain,
       peril, trigger_type, count(*) AS bonds, sum(principal_amount) AS principal,
       sum(principal_amount::DOUBLE * annual_spread_pct)
           / sum(principal_amount) FILTER (annual_spread_pct IS NOT NULL) AS weighted_spread
FROM bonds
GROUP BY CUBE (peril, trigger_type)
HAVING count(*) > 0

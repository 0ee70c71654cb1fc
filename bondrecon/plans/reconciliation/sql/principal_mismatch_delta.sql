WITH sheets AS (
    SELECT indication_date, row_number() OVER (ORDER BY indication_date DESC NULLS LAST) AS back
    FROM (SELECT DISTINCT indication_date FROM quotes_swissre)
), bonds AS (
    SELECT instrument_id,
           bool_or(differs) FILTER (back = 1) AS curr,
           bool_or(differs) FILTER (back = 2) AS prev
    FROM ${principal_pairs} JOIN sheets USING (indication_date)
    GROUP BY ALL
)
SELECT instrument_id,
       CASE
           WHEN curr AND prev THEN 'persisting'
           WHEN curr THEN 'opened'
           WHEN curr IS NULL THEN 'unchecked'
           ELSE 'resolved'
       END AS outcome
FROM bonds
WHERE curr OR prev

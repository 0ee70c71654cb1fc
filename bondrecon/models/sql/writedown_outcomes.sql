-- The bonds that the write-down model scores, and what became of them in the next 182 days.
WITH notionals AS (
    SELECT cusip_key, indication_date - DATE '2023-12-22' AS day,
           max(notional_outstanding) AS notional
    FROM ${keyed_quotes}
    WHERE notional_outstanding IS NOT NULL
    GROUP BY ALL
)
SELECT cusip_key, arg_max(notional, day) < arg_min(notional, day) AS written_down
FROM notionals
WHERE day BETWEEN 0 AND 182
GROUP BY ALL
HAVING min(day) = 0

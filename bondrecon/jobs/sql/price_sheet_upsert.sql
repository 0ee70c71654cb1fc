WITH offers AS (
    SELECT cusip_key, indication_date, mid_price, received_at, true AS stored FROM ${sheet_rows}
    UNION ALL
    SELECT upper(cusip), indication_date, mid_price, received_at, false
    FROM ${parsed_sheet_lines}
    WHERE outcome = 'loaded'
)
SELECT cusip_key, indication_date, mid_price, received_at,
       CASE
           WHEN stored THEN 'kept'
           WHEN bool_or(stored) OVER pair THEN 'updated'
           ELSE 'inserted'
       END AS outcome
FROM offers
WHERE cusip_key <> '' AND indication_date IS NOT NULL
WINDOW pair AS (PARTITION BY cusip_key, indication_date)
QUALIFY row_number() OVER (
    PARTITION BY cusip_key, indication_date
    ORDER BY received_at DESC, mid_price DESC NULLS LAST, stored DESC
) = 1

WITH islands AS (
    SELECT *, max(indication_date) OVER () AS latest_date,
           row_number() OVER (PARTITION BY cusip_key ORDER BY indication_date)
               - row_number() OVER (PARTITION BY cusip_key, close_price ORDER BY indication_date)
               AS island
    FROM ${sheet_closes}
)
SELECT cusip_key, min(indication_date) AS first_date, max(indication_date) AS last_date,
       close_price, count(*) AS quote_dates, bool_or(indication_date = latest_date) AS ongoing
FROM islands
GROUP BY cusip_key, close_price, island
HAVING count(*) >= 4

WITH prices AS (
    SELECT cusip_key, indication_date,
           close_price::DOUBLE / 10 ** greatest(ceil(log10(close_price::DOUBLE / 200)), 0) AS price
    FROM ${sheet_closes}
), around AS (
    SELECT *, lag(price, 2) OVER history AS first, lag(price) OVER history AS second,
           greatest(price, lead(price) OVER history) AS later,
           lead(price) OVER history IS NOT NULL AS confirmed
    FROM prices
    WINDOW history AS (PARTITION BY cusip_key ORDER BY indication_date)
), falls AS (
    SELECT *, if(first < later / 3, second, least(first, second)) AS earlier
    FROM around
    WHERE first IS NOT NULL AND round(later / earlier, 12) < 0.9
)
SELECT indication_date, peril, count(*) FILTER (confirmed) AS bonds,
       sum(if(confirmed, amount, 0)) AS principal,
       sum(if(confirmed, amount::DOUBLE * (earlier - later) / 100, 0)) AS value_lost,
       count(*) FILTER (NOT confirmed) AS unconfirmed_bonds,
       sum(if(confirmed, 0, amount::DOUBLE * (earlier - later) / 100)) AS unconfirmed_loss
FROM falls JOIN ${securities} USING (cusip_key)
WHERE amount > 0
GROUP BY ALL

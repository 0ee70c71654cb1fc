WITH moves AS (
    SELECT *, close_price::DECIMAL(19, 6) - lag(close_price) OVER history AS price_change,
           max(close_price) OVER history - close_price::DECIMAL(19, 6) AS drawdown
    FROM ${sheet_closes}
    WINDOW history AS (PARTITION BY cusip_key ORDER BY indication_date)
)
SELECT cusip_key, indication_date, close_price, price_change::DECIMAL(19, 6) AS price_change,
       CASE WHEN count(price_change) OVER latest = 13 THEN stddev_samp(price_change) OVER latest END
           AS volatility,
       drawdown::DECIMAL(19, 6) AS drawdown
FROM moves
WINDOW latest AS (PARTITION BY cusip_key ORDER BY indication_date ROWS 12 PRECEDING)

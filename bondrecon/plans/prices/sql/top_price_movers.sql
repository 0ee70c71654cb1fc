WITH moves AS (
    SELECT *, (curr_mid_price - prev_mid_price)::DECIMAL(19, 6) AS price_change,
           CASE WHEN price_change > 0 THEN 'up' ELSE 'down' END AS direction
    FROM ${sheet_moves}
    WHERE curr_mid_price <> prev_mid_price
)
SELECT indication_date, direction,
       (row_number() OVER (
           PARTITION BY indication_date, direction ORDER BY abs(price_change) DESC, cusip_key
       ))::INT AS place,
       cusip_key, prev_mid_price, curr_mid_price, price_change
FROM moves
QUALIFY place <= 10

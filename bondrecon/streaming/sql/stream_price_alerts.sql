WITH observations AS (
    SELECT cusip_key, received_at,
           lag(max(mid_price)) OVER (PARTITION BY cusip_key ORDER BY received_at) AS prev_mid_price,
           max(mid_price) AS curr_mid_price
    FROM ${keyed_quotes}
    WHERE feed = 'quotes_swissre' AND mid_price > 0
    GROUP BY cusip_key, received_at
)
SELECT *, (curr_mid_price - prev_mid_price)::DECIMAL(19, 6) AS price_change
FROM observations
WHERE abs(curr_mid_price - prev_mid_price) > 0.03 * prev_mid_price::DECIMAL(24, 6)

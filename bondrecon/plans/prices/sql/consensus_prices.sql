WITH quotes AS (
    SELECT *,
           CASE
               WHEN mid_price > 0 THEN mid_price
               WHEN bid_price > 0 AND bid_price <= ask_price
                   THEN (bid_price::DECIMAL(24, 6) + ask_price) * 0.5
           END::DECIMAL(24, 8) AS price
    FROM ${keyed_quotes}
    WHERE indication_date BETWEEN DATE '2024-03-21' AND DATE '2024-06-28'
), newest AS (
    SELECT DISTINCT ON (feed, cusip_key) cusip_key, price
    FROM quotes
    WHERE price IS NOT NULL
    ORDER BY indication_date DESC, received_at DESC, price DESC
)
SELECT cusip_key, count(*)::INT AS broker_count,
       min(price)::DOUBLE AS low_price, max(price)::DOUBLE AS high_price,
       median(price)::DOUBLE AS consensus_price, max(price) > min(price) * 1.03 AS disputed
FROM newest
GROUP BY ALL

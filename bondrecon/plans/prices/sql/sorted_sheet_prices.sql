-- The prices whose quantiles are estimated.
SELECT indication_date, list(mid_price ORDER BY mid_price) AS prices
FROM quotes_swissre
WHERE indication_date IS NOT NULL AND mid_price IS NOT NULL
GROUP BY ALL

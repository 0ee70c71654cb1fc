WITH centred AS (
    SELECT *, date_trunc('quarter', indication_date) AS quarter_start,
           median(mid_price::DECIMAL(24, 8))
               OVER (PARTITION BY cusip_key, date_trunc('quarter', indication_date)) AS centre
    FROM ${keyed_quotes}
    WHERE feed = 'quotes_swissre' AND mid_price IS NOT NULL
), measured AS (
    SELECT *, median(abs(mid_price - centre)) OVER (PARTITION BY cusip_key, quarter_start) AS usual
    FROM centred
)
SELECT cusip_key, indication_date, received_at, mid_price,
       centre::DOUBLE AS median_price, usual::DOUBLE AS median_deviation
FROM measured
WHERE abs(mid_price - centre) > 10 * usual AND abs(mid_price - centre) > 3

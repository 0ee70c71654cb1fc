SELECT DISTINCT ON (cusip_key)
       cusip_key, indication_date, mid_price, received_at,
       min(indication_date) OVER bond AS first_date, count(*) OVER bond AS row_count
FROM ${keyed_quotes}
WHERE feed = 'quotes_ak'
WINDOW bond AS (PARTITION BY cusip_key)
ORDER BY indication_date DESC, received_at DESC, mid_price DESC NULLS LAST

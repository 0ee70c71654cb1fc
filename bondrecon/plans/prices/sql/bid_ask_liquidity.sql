SELECT cusip_key, date_trunc('quarter', indication_date)::DATE AS quarter_start,
       count(DISTINCT indication_date) AS quote_dates,
       count(*) FILTER (both_sides AND bid_price <= ask_price) AS two_sided,
       count(*) FILTER (both_sides AND bid_price > ask_price) AS crossed,
       count(*) FILTER (both_sides IS NOT TRUE) AS incomplete,
       avg(ask_price - bid_price) FILTER (both_sides AND bid_price <= ask_price) AS mean_width
FROM (
    SELECT DISTINCT *, bid_price > 0 AND ask_price > 0 AS both_sides
    FROM ${keyed_quotes}
    WHERE feed = 'quotes_rbc'
)
GROUP BY ALL

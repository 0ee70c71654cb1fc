SELECT cusip_key, date_trunc('month', indication_date)::DATE AS month_start,
       first(mid_price ORDER BY indication_date, received_at, mid_price) AS open_price,
       max(mid_price) AS high_price,
       min(mid_price) AS low_price,
       last(mid_price ORDER BY indication_date, received_at, mid_price) AS close_price,
       count(*) AS row_count
FROM ${keyed_quotes}
WHERE feed = 'quotes_swissre' AND mid_price > 0
GROUP BY ALL

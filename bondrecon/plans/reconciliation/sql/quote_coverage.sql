SELECT instrument_id,
       max(indication_date) FILTER (feed = 'quotes_ak') AS last_ak,
       max(indication_date) FILTER (feed = 'quotes_swissre') AS last_swissre,
       max(indication_date) FILTER (feed = 'quotes_rbc') AS last_rbc,
       max(indication_date) FILTER (feed = 'quotes_bloomberg') AS last_bloomberg,
       (count(DISTINCT feed) FILTER (indication_date >= DATE '2024-03-21'))::INT AS recent_feeds
FROM ${book_rows}
LEFT JOIN (FROM ${keyed_quotes} WHERE indication_date <= DATE '2024-06-28') USING (cusip_key)
GROUP BY ALL

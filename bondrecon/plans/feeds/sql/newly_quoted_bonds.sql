SELECT feed, cusip_key, min(indication_date) AS first_date,
       min(min(indication_date)) OVER (PARTITION BY cusip_key) >= DATE '2024-05-30' AS new_to_market
FROM ${keyed_quotes}
WHERE feed <> 'quotes_bloomberg'
GROUP BY feed, cusip_key
QUALIFY first_date >= DATE '2024-05-30'

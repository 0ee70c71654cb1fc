SELECT DISTINCT ON (feed, cusip_key)
       feed, cusip_key, indication_date, received_at, mid_price, bid_price, ask_price
FROM ${all_quotes}
WHERE feed <> 'quotes_bloomberg' AND indication_date >= DATE '2024-03-21'
ORDER BY indication_date DESC, received_at DESC, mid_price DESC NULLS LAST,
         bid_price DESC NULLS LAST, ask_price DESC NULLS LAST

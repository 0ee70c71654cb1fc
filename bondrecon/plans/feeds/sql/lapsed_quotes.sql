SELECT feed, cusip_key, indication_date, (DATE '2024-06-28' - indication_date)::INT AS age_days,
       mid_price, bid_price, ask_price
FROM ${keyed_quotes}
WHERE feed <> 'quotes_bloomberg'
QUALIFY age_days >= 100 AND row_number() OVER (
    PARTITION BY feed, cusip_key
    ORDER BY indication_date DESC, received_at DESC, mid_price DESC NULLS LAST,
             bid_price DESC NULLS LAST, ask_price DESC NULLS LAST
) = 1

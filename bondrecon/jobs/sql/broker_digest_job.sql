SELECT DISTINCT ON (feed, cusip_key)
       DATE '2024-06-28' AS run_date, feed, cusip_key, 1::BIGINT AS rank_id, cusip, indication_date,
       bond_name, notional_outstanding, mid_price, coupon, bid_price, ask_price, received_at
FROM ${all_quotes}
WHERE feed <> 'quotes_bloomberg' AND indication_date >= DATE '2024-03-21'
ORDER BY indication_date DESC, received_at DESC, bond_name DESC NULLS LAST,
         notional_outstanding DESC NULLS LAST, mid_price DESC NULLS LAST, coupon DESC NULLS LAST,
         bid_price DESC NULLS LAST, ask_price DESC NULLS LAST, cusip DESC

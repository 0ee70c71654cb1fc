SELECT DISTINCT ON (cusip_key, indication_date)
       cusip_key, indication_date, bond_name, notional_outstanding, mid_price, coupon, received_at,
       count(*) OVER (PARTITION BY cusip_key, indication_date) AS row_count
FROM ${keyed_quotes}
WHERE feed = 'quotes_swissre'
ORDER BY received_at DESC, mid_price DESC NULLS LAST, coupon DESC NULLS LAST,
         bond_name DESC NULLS LAST, notional_outstanding DESC NULLS LAST

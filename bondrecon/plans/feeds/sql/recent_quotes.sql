SELECT row_number() OVER (
           PARTITION BY cusip_key
           ORDER BY indication_date DESC NULLS LAST, received_at DESC,
                    bid_price DESC NULLS LAST, ask_price DESC NULLS LAST, cusip DESC
       ) AS rank_id,
       cusip_key, cusip, indication_date, bid_price, ask_price, received_at
FROM (SELECT *, upper(rtrim(cusip, ' ')) AS cusip_key FROM quotes_rbc)
QUALIFY rank_id = 1 AND DATE '2024-06-28' - indication_date < 100
ORDER BY indication_date DESC

WITH quotes AS ${keyed_quotes}
SELECT cusip_key, indication_date, ak.received_at AS ak_received_at,
       rbc.received_at AS rbc_received_at, ak.mid_price, rbc.bid_price, rbc.ask_price
FROM quotes ak JOIN quotes rbc USING (cusip_key, indication_date)
WHERE ak.feed = 'quotes_ak' AND ak.mid_price > 0
  AND rbc.bid_price > 0 AND rbc.bid_price <= rbc.ask_price
  AND ak.received_at BETWEEN rbc.received_at - INTERVAL 24 HOUR
                         AND rbc.received_at + INTERVAL 24 HOUR
  AND (ak.mid_price < rbc.bid_price OR ak.mid_price > rbc.ask_price)

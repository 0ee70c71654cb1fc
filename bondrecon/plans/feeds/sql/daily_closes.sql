-- Each feed's last received positive price per bond and date.
SELECT DISTINCT ON (feed, cusip_key, indication_date)
       feed, cusip_key, indication_date, mid_price AS close_price
FROM ${keyed_quotes}
WHERE mid_price > 0
ORDER BY received_at DESC, mid_price DESC

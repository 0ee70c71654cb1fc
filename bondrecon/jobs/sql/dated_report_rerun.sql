SELECT indication_date AS run_date, cusip, bond_name, mid_price, received_at
FROM quotes_swissre
WHERE (indication_date = DATE '2024-06-14' AND mid_price < 100)
   OR (indication_date = DATE '2024-06-28' AND mid_price < 97)

-- The rows of the quote log, without the line numbers that ties leave open.
SELECT indication_date, (DATE '2024-06-28' - indication_date)::INT AS age_days,
       received_at, cusip, bond_name, mid_price
FROM quotes_swissre
WHERE age_days < 100

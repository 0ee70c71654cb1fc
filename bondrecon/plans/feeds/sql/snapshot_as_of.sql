SELECT *
FROM quotes_bloomberg
WHERE indication_date <= DATE '2024-03-31'
QUALIFY indication_date = max(indication_date) OVER ()

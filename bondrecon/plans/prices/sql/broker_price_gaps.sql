SELECT DISTINCT ON (ak.cusip_key, ak.indication_date)
       ak.cusip_key, ak.indication_date, ak.close_price AS ak_price,
       sheet.indication_date AS sheet_date, sheet.close_price AS sheet_price,
       (ak.close_price - sheet.close_price)::DECIMAL(19, 6) AS price_gap
FROM ${daily_closes} ak
LEFT JOIN ${sheet_closes} sheet
    ON sheet.cusip_key = ak.cusip_key
   AND ak.indication_date - sheet.indication_date BETWEEN 0 AND 14
WHERE ak.feed = 'quotes_ak'
ORDER BY sheet.indication_date DESC

-- Every pair of a book row and a sheet row of any date that can be compared.
SELECT instrument_id, principal_amount, notional_outstanding, indication_date, received_at,
       principal_amount <> notional_outstanding AS differs
FROM ${book_rows} JOIN ${sheet_rows} USING (cusip_key)
WHERE cusip_key <> '' AND principal_amount IS NOT NULL AND notional_outstanding IS NOT NULL

SELECT sponsor_id, sponsor_name, instrument_id, instrument_name, inception_date, expiration_date,
       principal_amount, annual_spread_pct, notional_outstanding
FROM ${book_rows} JOIN ${latest_sheet} USING (cusip_key)
WHERE principal_amount <> notional_outstanding

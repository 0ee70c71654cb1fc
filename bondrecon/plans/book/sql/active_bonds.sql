SELECT sponsor_id, sponsor_name, instrument_id, instrument_name,
       inception_date, expiration_date, principal_amount, annual_spread_pct
FROM ${book_rows}
ORDER BY inception_date NULLS FIRST

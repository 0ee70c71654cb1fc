WITH latest AS (FROM quotes_bloomberg QUALIFY indication_date = max(indication_date) OVER ())
SELECT sponsor_id, sponsor_name, instrument_id, instrument_name, inception_date, expiration_date,
       principal_amount, annual_spread_pct, floating_spread
FROM ${book_rows} JOIN latest ON cusip_key = upper(rtrim(latest.cusip, ' '))
WHERE annual_spread_pct <> floating_spread

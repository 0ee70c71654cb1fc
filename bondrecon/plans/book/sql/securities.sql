SELECT DISTINCT ON (cusip_key) cusip_key, peril, max(principal_amount) AS amount
FROM ${book_rows}
GROUP BY cusip_key, instrument_id, peril
ORDER BY instrument_id

-- The bonds from which the audit sample is drawn.
SELECT peril, list(instrument_id) AS instrument_ids
FROM instruments
WHERE NOT instrument_deleted AND upper(rtrim(security_type, ' ')) = 'CAT BOND'
GROUP BY ALL

SELECT *
FROM instruments
WHERE cusip IS NULL
  AND NOT instrument_deleted
  AND upper(rtrim(security_type, ' ')) = 'CAT BOND'
  AND NOT contains(lower(instrument_name), 'test')

-- Every row of the active book, with the columns that other statements need.
SELECT s.sponsor_id, s.sponsor_name, i.instrument_id, i.instrument_name,
       t.inception_date, t.expiration_date, t.principal_amount, t.annual_spread_pct,
       upper(rtrim(i.cusip, ' ')) AS cusip_key,
       upper(rtrim(i.peril, ' ')) AS peril,
       upper(rtrim(i.trigger_type, ' ')) AS trigger_type,
       a.analysis_id, a.expected_loss_pct
FROM instruments i
JOIN sponsors s ON s.sponsor_id = i.sponsor_id
JOIN terms t ON t.instrument_id = i.instrument_id
JOIN analyses a ON a.instrument_id = t.instrument_id AND a.analysis_id = t.analysis_id
WHERE NOT i.instrument_deleted
  AND upper(rtrim(i.security_type, ' ')) = 'CAT BOND'
  AND upper(rtrim(i.status, ' ')) IN ('BOUND', 'ON HOLD')
  AND NOT contains(lower(i.instrument_name), 'test')
  AND NOT s.sponsor_deleted
  AND NOT regexp_matches(lower(s.sponsor_name), 'demo|test')
  AND rtrim(t.inuring_seq, ' ') = '1'
  AND a.is_default AND a.analysis_type = 12 AND upper(rtrim(a.vendor, ' ')) = 'AIR'

SELECT instrument_id, analysis_id, inception_date, expiration_date,
       principal_amount, annual_spread_pct, expected_loss_pct
FROM terms JOIN analyses USING (instrument_id, analysis_id)
WHERE is_default AND analysis_type = 12
  AND upper(rtrim(vendor, ' ')) = 'AIR' AND rtrim(inuring_seq, ' ') = '1'

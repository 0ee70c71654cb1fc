-- The weekly chart's data before its labels are word-wrapped.
SELECT cusip_key, concat_ws('     ', bond_name, status) AS label,
       curr_mid_price::DECIMAL(19, 6) - prev_mid_price AS price_change
FROM ${weekly_changes}

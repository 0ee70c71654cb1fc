-- The bonds whose implied spread is solved for, with the terms of their equations.
SELECT instrument_id, annual_spread_pct, close_price AS mid_price,
       (expiration_date - indication_date) / 365 AS years_left
FROM ${unambiguous_bonds} JOIN ${latest_closes} USING (cusip_key)
WHERE annual_spread_pct > 0 AND years_left > 0

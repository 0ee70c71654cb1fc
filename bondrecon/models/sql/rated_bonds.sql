-- The bonds that the spread models and the peer groups work on.
SELECT *
FROM ${unambiguous_bonds}
WHERE annual_spread_pct > 0 AND expected_loss_pct > 0
ORDER BY instrument_id

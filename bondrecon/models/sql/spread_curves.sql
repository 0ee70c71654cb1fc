WITH fits AS (
    SELECT peril, count(*) AS bonds,
           count(*) >= 3 AND count(DISTINCT expected_loss_pct) > 1 AS has_line,
           count(DISTINCT annual_spread_pct) > 1 AS spread_varies,
           regr_intercept(annual_spread_pct, expected_loss_pct) AS intercept,
           regr_slope(annual_spread_pct, expected_loss_pct) AS slope,
           regr_r2(annual_spread_pct, expected_loss_pct) AS r_squared
    FROM ${rated_bonds}
    GROUP BY peril
)
SELECT peril, bonds, if(has_line, intercept, NULL) AS intercept, if(has_line, slope, NULL) AS slope,
       if(has_line AND spread_varies, r_squared, NULL) AS r_squared
FROM fits

WITH quotes AS (
    SELECT *, dense_rank() OVER (PARTITION BY feed ORDER BY indication_date DESC) AS age
    FROM ${all_quotes}
    WHERE indication_date IS NOT NULL
    QUALIFY age <= 2 AND cusip_key <> ''
), notionals AS (
    SELECT cusip_key, max(notional_outstanding) AS notional
    FROM quotes WHERE notional_outstanding IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT age) = 2 AND count(DISTINCT notional_outstanding) = 1
), spreads AS (
    SELECT cusip_key, max(floating_spread) AS spread
    FROM quotes WHERE floating_spread IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT age) = 2 AND count(DISTINCT floating_spread) = 1
), active AS (
    SELECT DISTINCT instrument_id AS id, analysis_id AS analysis, notional, spread
    FROM ${book_rows} LEFT JOIN notionals USING (cusip_key) LEFT JOIN spreads USING (cusip_key)
)
SELECT terms.* REPLACE (
           if(principal_amount <> notional, notional, principal_amount) AS principal_amount,
           if(annual_spread_pct <> spread, spread, annual_spread_pct) AS annual_spread_pct
       ),
       CASE WHEN terms.principal_amount <> notional THEN terms.principal_amount END
           AS old_principal_amount,
       CASE WHEN terms.annual_spread_pct <> spread THEN terms.annual_spread_pct END AS old_spread_pct
FROM terms
LEFT JOIN active ON id = instrument_id AND analysis = analysis_id AND rtrim(inuring_seq, ' ') = '1'

SELECT indication_date,
       count(DISTINCT instrument_id) AS compared_bonds,
       count(DISTINCT instrument_id) FILTER (differs) AS mismatched_bonds,
       count(*) FILTER (differs) AS mismatch_rows,
       max(abs(principal_amount - notional_outstanding))::DECIMAL(38, 4) AS largest_gap
FROM (SELECT DISTINCT indication_date FROM quotes_swissre WHERE indication_date IS NOT NULL)
LEFT JOIN ${principal_pairs} USING (indication_date)
GROUP BY ALL

SELECT finding, instrument_id, analysis_id, count(*) AS row_count
FROM (
    SELECT 'unknown_sponsor' AS finding, instrument_id, NULL::BIGINT AS analysis_id
    FROM instruments ANTI JOIN sponsors USING (sponsor_id)
    UNION ALL
    SELECT 'terms_without_instrument', instrument_id, analysis_id
    FROM terms ANTI JOIN instruments USING (instrument_id)
    UNION ALL
    SELECT 'terms_without_analysis', instrument_id, analysis_id
    FROM terms ANTI JOIN analyses USING (instrument_id, analysis_id)
    UNION ALL
    SELECT 'dates_reversed', instrument_id, analysis_id
    FROM terms WHERE expiration_date < inception_date
    UNION ALL
    SELECT 'bad_principal', instrument_id, analysis_id
    FROM terms WHERE principal_amount IS NULL OR principal_amount <= 0
    UNION ALL
    SELECT 'analysis_without_instrument', instrument_id, analysis_id
    FROM analyses ANTI JOIN instruments USING (instrument_id)
    UNION ALL
    SELECT 'repeated_analysis', instrument_id, analysis_id
    FROM analyses QUALIFY count(*) OVER (PARTITION BY instrument_id, analysis_id) > 1
)
GROUP BY ALL

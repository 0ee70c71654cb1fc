WITH counts AS (
    SELECT source_table, cusip_key, count(*) AS row_count
    FROM (
        SELECT feed AS source_table, cusip_key FROM ${all_quotes}
        UNION ALL SELECT 'instruments', upper(rtrim(cusip, ' ')) FROM instruments
    )
    GROUP BY ALL
), valued AS (
    SELECT *,
           [(strpos('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ*@#', cusip_key[i]) - 1) * (2 - i % 2)
            FOR i IN range(1, 9)] AS worths
    FROM counts
)
SELECT source_table, cusip_key,
       CASE
           WHEN cusip_key IS NULL THEN 'missing'
           WHEN cusip_key = '' THEN 'blank'
           WHEN length(cusip_key) <> 9 THEN 'bad_length'
           WHEN regexp_matches(cusip_key, '[^0-9A-Z*@#]') THEN 'bad_character'
           WHEN (list_sum([w // 10 + w % 10 FOR w IN worths]) + TRY_CAST(cusip_key[9] AS INT))
               % 10 = 0 THEN 'valid'
           ELSE 'bad_check_digit'
       END AS verdict,
       row_count
FROM valued

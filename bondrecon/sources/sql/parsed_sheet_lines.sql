-- Every distinct sheet line but the headers, with its outcome and whatever values could be read.
WITH split AS (
    SELECT DISTINCT *,
           regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),){6}') AS has_shape,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM sheet_lines
    WHERE line_no <> 1
), unquoted AS (
    SELECT *,
           [nullif(nullif(trim(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ' '), ''), 'n/a')
            FOR f IN raw] AS field
    FROM split
), typed AS (
    SELECT *, [regexp_replace(replace(f, ',', ''), '%$', '') FOR f IN field[4:6]] AS number,
           CASE
               WHEN contains(field[2], '0000') THEN NULL
               WHEN regexp_full_match(field[2], '\d{4}-\d\d-\d\d')
                   THEN try_strptime(field[2], '%Y-%m-%d')
               WHEN regexp_full_match(field[2], '\d\d/\d\d/\d{4}')
                   THEN try_strptime(field[2], '%m/%d/%Y')
           END::DATE AS indication_date
    FROM unquoted
)
SELECT file_name, line_no, received_at,
       CASE
           WHEN trim(line_text, ' ') = '' THEN 'blank'
           WHEN NOT has_shape THEN 'bad_shape'
           WHEN field[1] IS NULL THEN 'no_cusip'
           WHEN indication_date IS NULL THEN 'bad_date'
           WHEN len([n FOR n IN number IF NOT regexp_full_match(n, '-?\d{1,12}(\.\d{1,4})?')]) > 0
               THEN 'bad_number'
           ELSE 'loaded'
       END AS outcome,
       field[1] AS cusip, indication_date, field[3] AS bond_name,
       TRY_CAST(number[1] AS DECIMAL(19, 4)) AS notional_outstanding,
       TRY_CAST(number[2] AS DECIMAL(18, 6)) AS mid_price,
       TRY_CAST(number[3] AS DECIMAL(18, 6)) AS coupon
FROM typed

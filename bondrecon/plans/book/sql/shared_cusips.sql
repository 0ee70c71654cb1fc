SELECT instrument_id, upper(rtrim(cusip, ' ')) AS cusip_key,
       count(*) OVER sharing AS instrument_count,
       count(DISTINCT sponsor_id) OVER sharing AS sponsor_count,
       min(instrument_id) OVER sharing AS first_instrument_id
FROM instruments
WHERE NOT instrument_deleted AND rtrim(cusip, ' ') <> ''
WINDOW sharing AS (PARTITION BY upper(rtrim(cusip, ' ')))
QUALIFY instrument_count > 1

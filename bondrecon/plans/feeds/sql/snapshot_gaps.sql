WITH appearances AS (
    SELECT DISTINCT cusip_key, indication_date FROM ${keyed_quotes} WHERE feed = 'quotes_swissre'
), steps AS (
    SELECT cusip_key,
           lag(indication_date) OVER (PARTITION BY cusip_key ORDER BY indication_date) AS last_seen,
           indication_date AS back_on
    FROM appearances
)
SELECT cusip_key, last_seen, back_on, count(*) AS missed_sheets
FROM steps
JOIN (SELECT DISTINCT indication_date FROM appearances)
    ON indication_date > last_seen AND indication_date < back_on
GROUP BY ALL

WITH positions AS (
    SELECT grain, if(grain = 'peril', peril, NULL) AS group_peril, instrument_id, cusip_key,
           max(principal_amount) AS amount
    FROM ${book_rows}, (VALUES ('peril'), ('total')) grains(grain)
    GROUP BY ALL HAVING amount > 0
), scenarios AS (
    SELECT lag(indication_date) OVER (ORDER BY indication_date) AS earlier, indication_date AS later
    FROM (SELECT DISTINCT indication_date FROM quotes_swissre WHERE indication_date IS NOT NULL)
    QUALIFY earlier IS NOT NULL
), closes AS (
    SELECT DISTINCT ON (cusip_key, indication_date) cusip_key, indication_date, mid_price
    FROM ${keyed_quotes}
    WHERE feed = 'quotes_swissre' AND mid_price IS NOT NULL
    ORDER BY received_at DESC, mid_price DESC
), prices AS (
    SELECT cusip_key, indication_date, list_sort(list(mid_price) OVER three)[2] AS price
    FROM closes
    WINDOW three AS (
        PARTITION BY cusip_key ORDER BY indication_date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING
    )
    QUALIFY count(*) OVER three = 3
), losses AS (
    SELECT grain, group_peril, later, count(*) AS bonds,
           sum(coalesce(amount::DOUBLE * (a.price::DECIMAL(24, 6) - b.price) / 100, 0))
               FILTER (later IS NOT NULL) AS loss
    FROM positions p
    LEFT JOIN scenarios ON true
    LEFT JOIN prices a ON a.cusip_key = p.cusip_key AND a.indication_date = earlier
    LEFT JOIN prices b ON b.cusip_key = p.cusip_key AND b.indication_date = later
    GROUP BY ALL
), worst AS (
    FROM losses
    QUALIFY row_number() OVER (PARTITION BY grain, group_peril ORDER BY loss DESC)
        <= ceil(count(*) OVER (PARTITION BY grain, group_peril) / 20)
)
SELECT grain, group_peril AS peril, bonds, min(loss) AS value_at_risk,
       avg(loss) AS expected_shortfall
FROM worst
GROUP BY ALL

WITH notionals AS (
    SELECT DISTINCT ON (cusip_key, indication_date) cusip_key, indication_date, notional_outstanding
    FROM ${keyed_quotes}
    WHERE notional_outstanding IS NOT NULL
    ORDER BY received_at DESC, notional_outstanding DESC
), steps AS (
    SELECT cusip_key, indication_date, lag(indication_date) OVER history AS prev_date,
           lag(notional_outstanding) OVER history AS prev_notional, notional_outstanding
    FROM notionals
    WINDOW history AS (PARTITION BY cusip_key ORDER BY indication_date)
)
SELECT *, (prev_notional - notional_outstanding)::DECIMAL(38, 4) AS reduction,
       EXISTS (
           FROM notionals later
           WHERE later.cusip_key = steps.cusip_key
             AND later.indication_date > steps.indication_date
             AND later.notional_outstanding >= steps.prev_notional
       ) AS reversed
FROM steps
WHERE notional_outstanding < prev_notional

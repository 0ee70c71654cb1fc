WITH coupons AS (
    SELECT DISTINCT ON (cusip_key, indication_date) cusip_key, indication_date, coupon
    FROM ${keyed_quotes}
    WHERE coupon IS NOT NULL
    ORDER BY received_at DESC, coupon DESC
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY cusip_key ORDER BY indication_date)
            - row_number() OVER (PARTITION BY cusip_key, coupon ORDER BY indication_date) AS island
    FROM coupons
), periods AS (
    SELECT cusip_key, coupon, island, min(indication_date) AS valid_from, count(*) AS quote_dates
    FROM islands GROUP BY ALL
)
SELECT cusip_key, valid_from, lead(valid_from) OVER history AS valid_to,
       coupon, lag(coupon) OVER history AS prev_coupon, quote_dates
FROM periods
WINDOW history AS (PARTITION BY cusip_key ORDER BY valid_from)

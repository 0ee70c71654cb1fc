WITH pairs AS (
    SELECT instrument_id, indication_date,
           if(feed = 'quotes_swissre', 'principal', 'spread') AS term,
           if(feed = 'quotes_swissre', principal_amount, annual_spread_pct) AS booked_value,
           coalesce(notional_outstanding, floating_spread) AS quoted_value,
           indication_date = latest_date AS is_latest
    FROM ${book_rows}
    JOIN (SELECT *, max(indication_date) OVER (PARTITION BY feed) AS latest_date FROM ${all_quotes})
        USING (cusip_key)
    WHERE feed IN ('quotes_swissre', 'quotes_bloomberg') AND cusip_key <> ''
), mismatches AS (
    SELECT DISTINCT *,
           max(indication_date) FILTER (booked_value = quoted_value)
               OVER (PARTITION BY term, instrument_id, booked_value) AS last_agreed,
           least(booked_value, quoted_value) AS small, greatest(booked_value, quoted_value) AS large
    FROM pairs
    QUALIFY is_latest AND booked_value <> quoted_value
)
SELECT term, instrument_id, booked_value, quoted_value, last_agreed,
       CASE
           WHEN last_agreed = indication_date THEN 'conflicting_quotes'
           WHEN large - small <= 0.01 THEN 'precision'
           WHEN small > 0 AND (abs(large - small * 100) <= 1
                               OR abs(large - small * 1000) <= 10
                               OR abs(large - small * 1000000) <= 10000) THEN 'units'
           WHEN last_agreed IS NOT NULL THEN 'stale_book'
           ELSE 'unexplained'
       END AS cause
FROM mismatches

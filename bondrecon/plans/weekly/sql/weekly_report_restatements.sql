WITH fridays AS (
    SELECT DISTINCT indication_date + ((12 - isodow(indication_date)) % 7)::INT AS run_date
    FROM quotes_swissre
    WHERE indication_date <= DATE '2024-06-28'
), runs AS (
    SELECT run_date, max(indication_date) AS curr_date,
           max(indication_date) FILTER (indication_date <= run_date - 7) AS prev_date
    FROM fridays JOIN quotes_swissre ON received_at::DATE <= run_date AND indication_date <= run_date
    GROUP BY run_date
), seen AS (
    SELECT DISTINCT ON (run_date, cusip_key, indication_date) *
    FROM runs JOIN ${sheet_rows} ON indication_date IN (curr_date, prev_date)
    WHERE cusip_key IS NOT NULL AND received_at::DATE <= run_date
    ORDER BY received_at DESC, mid_price DESC NULLS LAST, coupon DESC NULLS LAST
), sent AS (
    SELECT run_date, cusip_key,
           CASE
               WHEN prev.received_at IS NULL THEN 'New'
               WHEN curr.received_at IS NULL THEN 'Expired'
               WHEN curr.coupon <> prev.coupon THEN 'Coupon Changed'
               WHEN abs(curr.mid_price::DECIMAL(24, 6) - prev.mid_price)
                   > 0.03 * abs(prev.mid_price::DECIMAL(24, 6)) THEN 'Price Changed'
           END AS sent_status,
           (curr.mid_price::DECIMAL(24, 6) - prev.mid_price)::DECIMAL(19, 6) AS sent_price_change
    FROM (FROM seen WHERE indication_date = curr_date) curr
    FULL JOIN (FROM seen WHERE indication_date = prev_date) prev USING (run_date, cusip_key)
    WHERE sent_status IS NOT NULL
)
SELECT run_date, cusip_key, sent_status, status AS final_status, sent_price_change,
       (curr_mid_price::DECIMAL(24, 6) - prev_mid_price)::DECIMAL(19, 6) AS final_price_change
FROM sent FULL JOIN ${weekly_change_history} USING (run_date, cusip_key)
WHERE sent_status IS DISTINCT FROM status OR sent_price_change IS DISTINCT FROM final_price_change

SELECT DATE '2024-06-28' AS run_date, *,
       (curr_mid_price::DECIMAL(19, 6) - prev_mid_price)::DECIMAL(19, 6) AS price_change,
       count(*) OVER (PARTITION BY status) AS status_count
FROM ${weekly_changes}

SELECT feed, date_trunc('month', received_at)::DATE AS received_month,
       count(*) AS row_count,
       count(*) - count(DISTINCT quote) AS repeated_rows,
       count(*) FILTER (coalesce(cusip_key, '') = '') AS no_cusip_rows,
       count(*) FILTER (indication_date IS NULL) AS no_date_rows,
       count(*) FILTER (received_at::DATE > indication_date) AS late_rows,
       count(*) FILTER (received_at::DATE < indication_date) AS future_rows,
       max(received_at::DATE - indication_date)::INT AS max_lag_days
FROM ${all_quotes} quote
GROUP BY ALL

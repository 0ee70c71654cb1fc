SELECT feed, date_trunc('hour', received_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (indication_date < received_at::DATE) AS late_rows,
       count(*) FILTER (coalesce(cusip_key, '') = '') AS no_cusip_rows
FROM ${all_quotes}
GROUP BY ALL

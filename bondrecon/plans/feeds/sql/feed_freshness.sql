WITH quotes AS (
    SELECT *, max(indication_date) OVER (PARTITION BY feed) AS latest_date FROM ${all_quotes}
)
SELECT feed, latest_date, (DATE '2024-06-28' - latest_date)::INT AS age_days,
       count(*) FILTER (indication_date = latest_date) AS snapshot_rows,
       count(*) FILTER (indication_date > DATE '2024-06-28') AS future_rows,
       count(received_at) AS row_count
FROM (VALUES ('quotes_ak'), ('quotes_swissre'), ('quotes_rbc'), ('quotes_bloomberg')) feeds(feed)
LEFT JOIN quotes USING (feed)
GROUP BY feed, latest_date

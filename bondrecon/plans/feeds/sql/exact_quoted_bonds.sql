-- The true counts that the stored summaries estimate.
SELECT coalesce(feed, 'all') AS feed, month_start,
       count(*) AS row_count, count(DISTINCT cusip_key) AS bonds
FROM (SELECT *, date_trunc('month', indication_date)::DATE AS month_start FROM ${keyed_quotes})
GROUP BY CUBE (feed, month_start)
HAVING count(*) > 0

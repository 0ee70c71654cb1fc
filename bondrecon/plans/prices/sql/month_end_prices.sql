SELECT DISTINCT ON (cusip_key, month_end)
       cusip_key, indication_date + age::INT AS month_end, indication_date, close_price,
       age::INT AS age_days
FROM (SELECT *, unnest(range(100)) AS age FROM ${daily_closes} WHERE feed = 'quotes_ak')
WHERE month_end = last_day(month_end) AND month_end <= DATE '2024-06-30'
ORDER BY indication_date DESC

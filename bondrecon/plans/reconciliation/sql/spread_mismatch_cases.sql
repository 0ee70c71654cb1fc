WITH compared AS (
    SELECT instrument_id, indication_date, bool_or(annual_spread_pct <> floating_spread) AS differs
    FROM ${book_rows} JOIN ${keyed_quotes} USING (cusip_key)
    WHERE annual_spread_pct IS NOT NULL AND floating_spread IS NOT NULL
    GROUP BY ALL
), closing AS (
    SELECT *, min(indication_date) FILTER (NOT differs)
                  OVER (PARTITION BY instrument_id ORDER BY indication_date DESC) AS closed_on
    FROM compared
)
SELECT instrument_id, min(indication_date) AS opened_on, closed_on, count(*) AS snapshots,
       (coalesce(closed_on, DATE '2024-06-28') - min(indication_date))::INT AS age_days
FROM closing
WHERE differs
GROUP BY instrument_id, closed_on

WITH links AS (
    SELECT indication_date, count(prev_mid_price) AS bonds,
           coalesce(sum(curr_mid_price) FILTER (prev_mid_price IS NOT NULL)
                        / sum(prev_mid_price)::DOUBLE, 1) AS link_ratio
    FROM ${sheet_moves}
    GROUP BY ALL
)
SELECT *, 100 * product(link_ratio) OVER (ORDER BY indication_date) AS index_level FROM links

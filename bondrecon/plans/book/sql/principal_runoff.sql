WITH bonds AS (
    SELECT DISTINCT ON (instrument_id) *
    FROM ${book_rows}
    WHERE principal_amount > 0 AND inception_date < expiration_date
    ORDER BY principal_amount DESC, expiration_date DESC, inception_date DESC
), months AS (
    SELECT last_day(DATE '2024-06-01' + to_months(n::INT)) AS month_end FROM range(61) r(n)
)
SELECT month_end,
       count(*) FILTER (month_end < expiration_date) AS bonds,
       coalesce(sum(principal_amount) FILTER (month_end < expiration_date), 0) AS principal,
       coalesce(sum(principal_amount) FILTER (month_end = last_day(expiration_date)), 0)
           AS maturing_principal
FROM months LEFT JOIN bonds ON inception_date <= month_end
GROUP BY month_end

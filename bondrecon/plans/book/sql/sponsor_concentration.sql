WITH bonds AS (
    SELECT sponsor_id, instrument_id, max(principal_amount) AS amount FROM ${book_rows} GROUP BY ALL
), totals AS (
    SELECT sponsor_id, count(*) AS bonds, sum(amount) AS principal
    FROM bonds WHERE amount > 0 GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS place,
       principal::DOUBLE / sum(principal) OVER () AS principal_share,
       (sum(principal) OVER ranking)::DOUBLE / sum(principal) OVER () AS cumulative_share
FROM totals
WINDOW ranking AS (ORDER BY principal DESC, sponsor_id)

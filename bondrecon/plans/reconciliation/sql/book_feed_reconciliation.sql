SELECT cusip_key,
       CASE
           WHEN bool_and(booked) THEN 'book_only'
           WHEN NOT bool_or(booked) THEN 'feed_only'
           WHEN count(amount) FILTER (booked) = 0 OR count(amount) FILTER (NOT booked) = 0
               THEN 'not_comparable'
           WHEN count(DISTINCT amount) = 1 THEN 'matched'
           ELSE 'mismatched'
       END AS outcome,
       count(*) FILTER (booked) AS book_rows,
       count(*) FILTER (NOT booked) AS feed_rows,
       max(amount) FILTER (booked) AS principal_amount,
       max(amount) FILTER (NOT booked) AS notional_outstanding
FROM (
    SELECT cusip_key, true AS booked, principal_amount AS amount FROM ${book_rows}
    UNION ALL SELECT cusip_key, false, notional_outstanding FROM ${latest_sheet}
)
WHERE cusip_key <> ''
GROUP BY cusip_key
